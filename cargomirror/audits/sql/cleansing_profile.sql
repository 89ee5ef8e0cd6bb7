-- Every cell of every source table as one row with its type, counted per column.
WITH source_rows AS (
    SELECT 'freight_jobs' AS table_name, * FROM freight_jobs
    UNION ALL BY NAME SELECT 'job_totals' AS table_name, * FROM job_totals
    UNION ALL BY NAME SELECT 'job_cost_lines' AS table_name, * FROM job_cost_lines
    UNION ALL BY NAME SELECT 'air_waybills' AS table_name, * FROM air_waybills
    UNION ALL BY NAME SELECT 'air_cost_sheets' AS table_name, * FROM air_cost_sheets
    UNION ALL BY NAME SELECT 'sea_bills' AS table_name, * FROM sea_bills
    UNION ALL BY NAME SELECT 'sea_bookings' AS table_name, * FROM sea_bookings
    UNION ALL BY NAME SELECT 'cargo_lines' AS table_name, * FROM cargo_lines
    UNION ALL BY NAME SELECT 'customs_approvals' AS table_name, * FROM customs_approvals
    UNION ALL BY NAME SELECT 'finance_docs' AS table_name, * FROM finance_docs
    UNION ALL BY NAME SELECT 'vendor_vat_records' AS table_name, * FROM vendor_vat_records
    UNION ALL BY NAME SELECT 'finance_lines' AS table_name, * FROM finance_lines
),
cells AS (
    SELECT *, try_cast(cell AS DECIMAL(19, 4)) AS amount
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, doc_kind, posted_at))))
)
SELECT
    table_name,
    coalesce(doc_kind, 'all') AS doc_kind,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (
        data_type = 'VARCHAR' AND rtrim(cell, ' ') = '' OR data_type = 'TIMESTAMP' AND cell = '1900-01-01 00:00:00'
    ) AS blank_count,
    count(*) FILTER (data_type = 'DECIMAL(19,4)' AND round(amount, 2) <> amount) AS rounded_count,
    count(*) FILTER (data_type = 'DECIMAL(19,4)' AND abs(amount) >= 99999999999.995) AS overflow_count
FROM cells JOIN information_schema.columns USING (table_name, column_name)
WHERE data_type IN ('VARCHAR', 'TIMESTAMP', 'DECIMAL(19,4)')
GROUP BY 1, 2, 3
