-- Current customer and vendor invoices per live job.
WITH live AS (
    SELECT DISTINCT rtrim(job_no, ' ') AS job_no
    FROM freight_jobs WHERE job_no IS NOT NULL AND rtrim(status_code, ' ') <> 'DEL'
),
current_docs AS (
    SELECT * FROM finance_docs
    QUALIFY row_number() OVER (PARTITION BY doc_kind, ref_no ORDER BY trx_no DESC) = 1
),
billed AS (
    SELECT rtrim(job_no, ' ') AS job_no, doc_kind, round(invoice_and_vat_local_amt, 2) AS amount FROM current_docs
)
SELECT
    job_no,
    count(*) FILTER (doc_kind = 'credit_invoice') AS invoice_count,
    coalesce(sum(amount) FILTER (doc_kind = 'credit_invoice'), 0)::DECIMAL(38, 2) AS invoiced_amt,
    count(*) FILTER (doc_kind = 'vendor_invoice') AS purchase_count,
    coalesce(sum(amount) FILTER (doc_kind = 'vendor_invoice'), 0)::DECIMAL(38, 2) AS purchased_amt,
    purchase_count > 0 AND invoice_count = 0 AS unbilled
FROM live LEFT JOIN billed USING (job_no)
GROUP BY job_no
