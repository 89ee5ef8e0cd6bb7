-- The lines of the newest version of each customer payment.
SELECT
    trx_no,
    line_item_no,
    CASE WHEN rtrim(description, ' ') <> '' THEN description END AS description,
    CASE WHEN rtrim(acc_code, ' ') <> '' THEN acc_code END AS acc_code,
    CASE WHEN rtrim(paid_invoice_no, ' ') <> '' THEN paid_invoice_no END AS paid_invoice_no,
    round(coalesce(paid_invoice_trx_no, 0), 2)::DECIMAL(13, 2) AS paid_invoice_trx_no,
    round(coalesce(receipt_local_amt, 0), 2)::DECIMAL(13, 2) AS receipt_local_amt
FROM finance_lines
WHERE doc_kind = 'customer_receipt'
  AND trx_no IN (SELECT max(trx_no) FROM finance_docs WHERE doc_kind = 'customer_receipt' GROUP BY ref_no)
