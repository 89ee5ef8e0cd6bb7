SELECT trx_no, ref_no, invoice_no FROM finance_docs WHERE doc_kind = 'credit_invoice'
QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY trx_no DESC) = 1
