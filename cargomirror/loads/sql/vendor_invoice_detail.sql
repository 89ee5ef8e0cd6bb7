-- The lines of the newest version of each purchase invoice.
SELECT
    trx_no,
    line_item_no,
    CASE WHEN rtrim(item_code, ' ') <> '' THEN item_code END AS item_code,
    CASE WHEN rtrim(description, ' ') <> '' THEN description END AS description,
    round(coalesce(amt, 0), 2)::DECIMAL(13, 2) AS amt,
    CASE WHEN rtrim(curr_code, ' ') <> '' THEN curr_code END AS curr_code,
    round(coalesce(local_amt, 0), 2)::DECIMAL(13, 2) AS local_amt,
    round(coalesce(qty, 0), 2)::DECIMAL(13, 2) AS qty,
    round(coalesce(vat_amt, 0), 2)::DECIMAL(13, 2) AS vat_amt,
    CASE WHEN rtrim(vat_code, ' ') <> '' THEN vat_code END AS vat_code
FROM finance_lines
WHERE doc_kind = 'vendor_invoice'
  AND trx_no IN (SELECT max(trx_no) FROM finance_docs WHERE doc_kind = 'vendor_invoice' GROUP BY ref_no)
