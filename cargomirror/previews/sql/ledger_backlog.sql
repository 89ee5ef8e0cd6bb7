SELECT trx_no, posted_at, ref_no, local_amt
FROM finance_docs
WHERE doc_kind = 'sales_ledger'
QUALIFY coalesce(trx_no > max(trx_no) FILTER (posted_at < TIMESTAMP '2024-01-01') OVER (), true)
