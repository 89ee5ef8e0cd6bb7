-- The pieces of the export waybills that a first load keeps.
WITH waybill_per_job AS (
    SELECT * FROM air_waybills WHERE doc_kind = 'air_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
waybills AS (
    SELECT * FROM waybill_per_job
    QUALIFY row_number() OVER (PARTITION BY awb_no ORDER BY trx_no DESC) = 1
)
SELECT
    awb_no,
    line_item_no,
    round(coalesce(gross_weight, 0), 2)::DECIMAL(13, 2) AS gross_weight,
    round(coalesce(dimension, 0), 2)::DECIMAL(13, 2) AS dimension,
    round(coalesce(height, 0), 2)::DECIMAL(13, 2) AS height,
    round(coalesce(length, 0), 2)::DECIMAL(13, 2) AS length,
    round(coalesce(width, 0), 2)::DECIMAL(13, 2) AS width,
    round(coalesce(pcs, 0), 2)::DECIMAL(13, 2) AS pcs
FROM cargo_lines
WHERE doc_kind = 'air_export' AND rtrim(awb_no, ' ') IN (SELECT rtrim(awb_no, ' ') FROM waybills)
