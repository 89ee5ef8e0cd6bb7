-- The newest approval of each booking.
SELECT
    trx_no,
    booking_no,
    CASE WHEN rtrim(customs_privilege, ' ') <> '' THEN customs_privilege END AS customs_privilege,
    CASE WHEN rtrim(paperless_terminal, ' ') <> '' THEN paperless_terminal END AS paperless_terminal,
    CASE WHEN rtrim(approve_by, ' ') <> '' THEN approve_by END AS approve_by,
    nullif(approve_date_time, TIMESTAMP '1900-01-01') AS approve_date_time
FROM customs_approvals
WHERE booking_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_no ORDER BY trx_no DESC) = 1
