-- Every ledger entry.
SELECT
    trx_no,
    ref_no,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(invoice_or_cheque_no, ' ') <> '' THEN invoice_or_cheque_no END AS invoice_or_cheque_no,
    CASE WHEN rtrim(apply_to_invoice, ' ') <> '' THEN apply_to_invoice END AS apply_to_invoice,
    round(coalesce(local_amt, 0), 2)::DECIMAL(13, 2) AS local_amt
FROM finance_docs
WHERE doc_kind = 'sales_ledger'
