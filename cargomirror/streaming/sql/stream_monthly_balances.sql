-- Ledger movements per customer and month.
WITH entries AS (
    SELECT *, round(coalesce(local_amt, 0), 2) AS amount FROM finance_docs WHERE doc_kind = 'sales_ledger'
)
SELECT
    nullif(rtrim(customer_name, ' '), '') AS customer_name,
    date_trunc('month', posted_at)::DATE AS posted_month,
    count(*) AS entry_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(38, 2) AS debit_amt,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(38, 2) AS credit_amt,
    sum(amount)::DECIMAL(38, 2) AS net_amt,
    max(trx_no) AS last_trx_no
FROM entries
GROUP BY 1, 2
