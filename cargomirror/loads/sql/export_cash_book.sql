-- Every payment version under the cash book's column names.
SELECT
    trx_no AS entry_no,
    ref_no AS entry_ref,
    customer_name AS payer,
    receipt_date AS received_at,
    receipt_local_amt AS amount
FROM finance_docs
WHERE doc_kind = 'customer_receipt'
