-- The lines of the newest version of each customer invoice.
SELECT
    trx_no,
    line_item_no,
    CASE WHEN rtrim(item_code, ' ') <> '' THEN item_code END AS item_code,
    CASE WHEN rtrim(description, ' ') <> '' THEN description END AS description,
    CASE WHEN rtrim(bill_type_flag, ' ') <> '' THEN bill_type_flag END AS bill_type_flag,
    round(coalesce(local_amt, 0), 2)::DECIMAL(13, 2) AS local_amt,
    round(coalesce(qty, 0), 2)::DECIMAL(13, 2) AS qty,
    CASE WHEN rtrim(vat_code, ' ') <> '' THEN vat_code END AS vat_code
FROM finance_lines
WHERE doc_kind = 'credit_invoice'
  AND trx_no IN (SELECT max(trx_no) FROM finance_docs WHERE doc_kind = 'credit_invoice' GROUP BY ref_no)
