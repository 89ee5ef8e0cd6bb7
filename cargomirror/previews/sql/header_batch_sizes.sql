WITH skipped AS (
    SELECT job_no FROM freight_jobs WHERE job_no IS NOT NULL ORDER BY job_no LIMIT 17
),
jobs AS (
    SELECT * FROM freight_jobs
    WHERE job_no IS NOT NULL
      AND rtrim(status_code, ' ') <> 'DEL'
      AND rtrim(job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM skipped)
),
waybill_per_job AS (
    SELECT * FROM air_waybills WHERE doc_kind = 'air_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
waybills AS (
    SELECT * FROM waybill_per_job
    QUALIFY row_number() OVER (PARTITION BY awb_no ORDER BY trx_no DESC) = 1
),
bill_per_job AS (
    SELECT *, CASE WHEN rtrim(bl_no, ' ') <> '' THEN bl_no END AS bill_key
    FROM sea_bills WHERE doc_kind = 'sea_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
bills AS (
    SELECT * FROM bill_per_job
    QUALIFY row_number() OVER (PARTITION BY bill_key ORDER BY trx_no DESC) = 1
),
documents AS (
    SELECT DISTINCT doc_kind, ref_no FROM finance_docs
)
SELECT 'job_master' AS target_table, count(*) AS batch_rows
FROM jobs j LEFT JOIN job_totals t ON rtrim(j.job_no, ' ') = rtrim(t.job_no, ' ')
UNION ALL SELECT 'air_export_awb', count(*) FROM waybills
UNION ALL SELECT 'air_import_awb', count(*)
FROM (SELECT DISTINCT job_no FROM air_waybills WHERE doc_kind = 'air_import')
UNION ALL SELECT 'sea_export_bl', count(*) FROM bills
UNION ALL SELECT 'sea_import_bl', count(*)
FROM (SELECT DISTINCT job_no FROM sea_bills WHERE doc_kind = 'sea_import')
UNION ALL SELECT 'customs_privilege', count(DISTINCT booking_no) FROM customs_approvals
UNION ALL SELECT 'vendor_invoice', count(*) FROM documents WHERE doc_kind = 'vendor_invoice'
UNION ALL SELECT 'credit_invoice', count(*) FROM documents WHERE doc_kind = 'credit_invoice'
UNION ALL SELECT 'customer_receipt', count(*) FROM documents WHERE doc_kind = 'customer_receipt'
UNION ALL SELECT 'sales_ledger', count(*) FROM finance_docs WHERE doc_kind = 'sales_ledger'
