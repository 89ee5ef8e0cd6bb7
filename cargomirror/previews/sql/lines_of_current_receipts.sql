SELECT trx_no, line_item_no, paid_invoice_no, receipt_local_amt
FROM finance_lines
WHERE doc_kind = 'customer_receipt'
  AND trx_no IN (SELECT max(trx_no) FROM finance_docs WHERE doc_kind = 'customer_receipt' GROUP BY ref_no)
