-- Pieces of export waybills as a run at the start of 2024 and a later one append them.
WITH exports AS (
    SELECT * FROM air_waybills WHERE doc_kind = 'air_export'
),
first_run AS (
    SELECT * FROM exports WHERE posted_at < TIMESTAMP '2024-01-01'
),
taken AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL
    SELECT 2, * FROM exports WHERE coalesce(trx_no > (SELECT max(trx_no) FROM first_run), true)
),
per_job AS (
    SELECT * FROM taken
    QUALIFY row_number() OVER (PARTITION BY run_no, job_no ORDER BY trx_no DESC) = 1
),
numbers AS (
    SELECT DISTINCT run_no, rtrim(awb_no, ' ') AS match_key FROM per_job
)
SELECT
    run_no,
    awb_no,
    line_item_no,
    round(coalesce(gross_weight, 0), 2)::DECIMAL(13, 2) AS gross_weight,
    round(coalesce(dimension, 0), 2)::DECIMAL(13, 2) AS dimension,
    round(coalesce(height, 0), 2)::DECIMAL(13, 2) AS height,
    round(coalesce(length, 0), 2)::DECIMAL(13, 2) AS length,
    round(coalesce(width, 0), 2)::DECIMAL(13, 2) AS width,
    round(coalesce(pcs, 0), 2)::DECIMAL(13, 2) AS pcs
FROM cargo_lines JOIN numbers ON rtrim(awb_no, ' ') = match_key
WHERE doc_kind = 'air_export' AND (run_no = 2 OR posted_at < TIMESTAMP '2024-01-01')
