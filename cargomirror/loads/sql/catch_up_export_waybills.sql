-- Export waybills as runs of ten joined rows append them, found by walking the backlog row by row.
WITH RECURSIVE weighted AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY trx_no) AS place, trx_no, job_no, w.awb_no, count(*) AS joined_rows
    FROM air_waybills w LEFT JOIN air_cost_sheets s ON rtrim(w.awb_no, ' ') = rtrim(s.awb_no, ' ')
    WHERE doc_kind = 'air_export'
    GROUP BY trx_no, job_no, w.awb_no
),
walk (place, slots_before, slots_after) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT weighted.place, slots_after, slots_after + least(joined_rows, 10 - slots_after % 10)
    FROM walk JOIN weighted ON weighted.place = walk.place + 1
),
per_job AS (
    SELECT slots_before // 10 + 1 AS batch_no, trx_no, job_no, awb_no, (slots_after - slots_before)::INT AS slots_used
    FROM weighted JOIN walk USING (place)
    QUALIFY row_number() OVER (PARTITION BY batch_no, job_no ORDER BY trx_no DESC) = 1
)
SELECT * FROM per_job
QUALIFY row_number() OVER (PARTITION BY batch_no, awb_no ORDER BY trx_no DESC) = 1
