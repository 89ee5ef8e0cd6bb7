-- Cargo lines of each job's newest bill, by direction, month and container type.
WITH bills AS (
    SELECT * FROM sea_bills
    QUALIFY row_number() OVER (PARTITION BY doc_kind, job_no ORDER BY trx_no DESC) = 1
),
export_bills AS (
    SELECT * FROM bills WHERE doc_kind = 'sea_export' AND rtrim(bl_no, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY rtrim(bl_no, ' ') ORDER BY trx_no DESC) = 1
),
shipped AS (
    SELECT b.doc_kind, b.trx_no, etd_date, container_type, container_no
    FROM cargo_lines l JOIN bills b USING (doc_kind, trx_no) WHERE b.doc_kind = 'sea_import'
    UNION ALL
    SELECT b.doc_kind, b.trx_no, etd_date, container_type, container_no
    FROM cargo_lines l JOIN export_bills b ON l.doc_kind = b.doc_kind AND rtrim(l.bl_no, ' ') = rtrim(b.bl_no, ' ')
)
SELECT
    doc_kind,
    date_trunc('month', nullif(etd_date, TIMESTAMP '1900-01-01'))::DATE AS etd_month,
    CASE WHEN rtrim(container_type, ' ') <> '' THEN container_type END AS container_type,
    count(*) AS line_count,
    count(DISTINCT trx_no) AS bill_count,
    count(DISTINCT container_no) FILTER (rtrim(container_no, ' ') <> '') AS container_count
FROM shipped
GROUP BY 1, 2, 3
