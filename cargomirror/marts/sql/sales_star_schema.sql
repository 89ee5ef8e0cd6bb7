-- The lines of current customer invoices; the members of each dimension are numbered by their value.
WITH invoices AS (
    SELECT * FROM finance_docs WHERE doc_kind = 'credit_invoice' QUALIFY trx_no = max(trx_no) OVER (PARTITION BY ref_no)
),
facts AS (
    SELECT
        trx_no, line_item_no, i.posted_at::DATE AS posted_date, l.qty, l.local_amt,
        nullif(rtrim(customer_name, ' '), '') AS customer,
        nullif(rtrim(job_no, ' '), '') AS job,
        nullif(rtrim(item_code, ' '), '') AS item
    FROM finance_lines l JOIN invoices i USING (doc_kind, trx_no)
)
SELECT
    trx_no,
    line_item_no,
    posted_date,
    IF(customer IS NULL, 0, dense_rank() OVER (ORDER BY customer NULLS LAST)) AS customer_key,
    customer AS customer_name,
    IF(job IS NULL, 0, dense_rank() OVER (ORDER BY job NULLS LAST)) AS job_key,
    job AS job_no,
    (SELECT nullif(max(rtrim(job_type, ' ')), '') FROM freight_jobs j WHERE rtrim(j.job_no, ' ') = job) AS job_type,
    IF(item IS NULL, 0, dense_rank() OVER (ORDER BY item NULLS LAST)) AS item_key,
    item AS item_code,
    round(coalesce(qty, 0), 2)::DECIMAL(38, 2) AS qty,
    round(coalesce(local_amt, 0), 2)::DECIMAL(38, 2) AS local_amt
FROM facts
