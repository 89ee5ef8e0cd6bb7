-- Every ledger entry with its account's balance.
WITH entries AS (
    SELECT
        nullif(rtrim(customer_name, ' '), '') AS customer_name,
        trx_no,
        ref_no,
        round(coalesce(local_amt, 0), 2)::DECIMAL(38, 2) AS local_amt
    FROM finance_docs WHERE doc_kind = 'sales_ledger'
)
SELECT *, sum(local_amt) OVER (PARTITION BY customer_name ORDER BY trx_no) AS balance FROM entries
