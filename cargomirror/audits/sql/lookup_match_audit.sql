-- Headers by their number of lookup rows, and the lookup rows that no header uses.
WITH headers (lookup_table, key) AS (
    SELECT 'job_totals', rtrim(job_no, ' ') FROM freight_jobs
    UNION ALL SELECT 'air_cost_sheets', rtrim(awb_no, ' ') FROM air_waybills WHERE doc_kind = 'air_export'
    UNION ALL SELECT 'sea_bookings', rtrim(booking_no, ' ') FROM sea_bills WHERE doc_kind = 'sea_export'
    UNION ALL SELECT 'vendor_vat_records', rtrim(ref_no, ' ') FROM finance_docs WHERE doc_kind = 'vendor_invoice'
),
lookups (lookup_table, key) AS (
    SELECT 'job_totals', rtrim(job_no, ' ') FROM job_totals
    UNION ALL SELECT 'air_cost_sheets', rtrim(awb_no, ' ') FROM air_cost_sheets
    UNION ALL SELECT 'sea_bookings', rtrim(booking_no, ' ') FROM sea_bookings
    UNION ALL SELECT 'vendor_vat_records', rtrim(ref_no, ' ') FROM vendor_vat_records
),
counted AS (
    SELECT lookup_table,
           (SELECT count(*) FROM lookups l WHERE l.lookup_table = h.lookup_table AND l.key = h.key) AS matches
    FROM headers h
),
unused AS (
    SELECT lookup_table FROM lookups ANTI JOIN headers USING (lookup_table, key)
)
SELECT
    t.lookup_table,
    count(matches) AS header_rows,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many,
    (coalesce(sum(matches), 0) + unmatched)::BIGINT AS joined_rows,
    (SELECT count(*) FROM unused u WHERE u.lookup_table = t.lookup_table) AS unused_lookup_rows
FROM (VALUES ('job_totals'), ('air_cost_sheets'), ('sea_bookings'), ('vendor_vat_records')) t (lookup_table)
LEFT JOIN counted c ON c.lookup_table = t.lookup_table
GROUP BY t.lookup_table
