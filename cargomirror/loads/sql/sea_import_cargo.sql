-- The goods on the newest import bill of each job.
SELECT
    trx_no,
    line_item_no,
    CASE WHEN rtrim(goods_description01, ' ') <> '' THEN goods_description01 END AS goods_description01,
    CASE WHEN rtrim(container_no, ' ') <> '' THEN container_no END AS container_no,
    CASE WHEN rtrim(container_type, ' ') <> '' THEN container_type END AS container_type,
    CASE WHEN rtrim(seal_no, ' ') <> '' THEN seal_no END AS seal_no
FROM cargo_lines
WHERE doc_kind = 'sea_import'
  AND trx_no IN (SELECT max(trx_no) FROM sea_bills WHERE doc_kind = 'sea_import' GROUP BY job_no)
