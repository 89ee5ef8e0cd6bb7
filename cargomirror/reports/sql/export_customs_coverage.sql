-- Current exports with the newest approval of their booking.
WITH waybill_per_job AS (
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
exports AS (
    SELECT doc_kind, trx_no, job_no, booking_no FROM waybills
    UNION ALL
    SELECT doc_kind, trx_no, job_no, booking_no FROM bills
),
approvals AS (
    SELECT * FROM customs_approvals WHERE rtrim(booking_no, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY rtrim(booking_no, ' ') ORDER BY trx_no DESC) = 1
)
SELECT
    e.*,
    a.trx_no AS approval_trx_no,
    CASE WHEN rtrim(customs_privilege, ' ') <> '' THEN customs_privilege END AS customs_privilege,
    nullif(approve_date_time, TIMESTAMP '1900-01-01') AS approve_date_time
FROM exports e LEFT JOIN approvals a ON rtrim(e.booking_no, ' ') = rtrim(a.booking_no, ' ')
