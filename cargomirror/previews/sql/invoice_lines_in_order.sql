SELECT trx_no, line_item_no, item_code, local_amt
FROM finance_lines
WHERE doc_kind = 'credit_invoice'
ORDER BY trx_no NULLS FIRST, line_item_no NULLS FIRST
