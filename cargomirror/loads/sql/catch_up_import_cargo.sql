-- Import cargo as runs of twenty bills append it.
WITH batched AS (
    SELECT (row_number() OVER (ORDER BY trx_no) - 1) // 20 + 1 AS batch_no, trx_no, job_no
    FROM sea_bills WHERE doc_kind = 'sea_import'
),
kept AS (
    SELECT batch_no, max(trx_no) AS trx_no FROM batched GROUP BY batch_no, job_no
)
SELECT
    batch_no,
    trx_no,
    line_item_no,
    CASE WHEN rtrim(goods_description01, ' ') <> '' THEN goods_description01 END AS goods_description01,
    CASE WHEN rtrim(container_no, ' ') <> '' THEN container_no END AS container_no,
    CASE WHEN rtrim(container_type, ' ') <> '' THEN container_type END AS container_type,
    CASE WHEN rtrim(seal_no, ' ') <> '' THEN seal_no END AS seal_no
FROM cargo_lines JOIN kept USING (trx_no)
WHERE doc_kind = 'sea_import'
