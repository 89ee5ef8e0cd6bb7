-- The containers of the export bills that a first load keeps.
WITH bill_per_job AS (
    SELECT *, CASE WHEN rtrim(bl_no, ' ') <> '' THEN bl_no END AS bill_key
    FROM sea_bills WHERE doc_kind = 'sea_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
bills AS (
    SELECT * FROM bill_per_job
    QUALIFY row_number() OVER (PARTITION BY bill_key ORDER BY trx_no DESC) = 1
)
SELECT
    bl_no,
    line_item_no,
    CASE WHEN rtrim(container_no, ' ') <> '' THEN container_no END AS container_no,
    CASE WHEN rtrim(seal_no, ' ') <> '' THEN seal_no END AS seal_no,
    CASE WHEN rtrim(container_type, ' ') <> '' THEN container_type END AS container_type,
    round(coalesce(gross_weight, 0), 2)::DECIMAL(13, 2) AS gross_weight,
    round(coalesce(pcs, 0), 2)::DECIMAL(13, 2) AS pcs
FROM cargo_lines
WHERE doc_kind = 'sea_export'
  AND rtrim(bl_no, ' ') <> ''
  AND rtrim(bl_no, ' ') IN (SELECT rtrim(bl_no, ' ') FROM bills)
