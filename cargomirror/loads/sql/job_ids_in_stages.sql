-- Job ids as a run at the start of 2024 and a later one hand them out.
WITH visible AS (
    SELECT 1 AS run_no, * FROM freight_jobs WHERE job_no IS NOT NULL AND create_date_time < TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT 2, * FROM freight_jobs WHERE job_no IS NOT NULL
),
skipped AS (
    SELECT run_no, job_no FROM visible QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY job_no) <= 17
),
eligible AS (
    SELECT * FROM visible v
    ANTI JOIN skipped s ON v.run_no = s.run_no AND rtrim(v.job_no, ' ') = rtrim(s.job_no, ' ')
    WHERE rtrim(status_code, ' ') <> 'DEL'
),
taken AS (
    SELECT * FROM eligible QUALIFY run_no = min(run_no) OVER (PARTITION BY rtrim(job_no, ' '))
)
SELECT row_number() OVER (ORDER BY run_no, j.job_no) AS id, run_no, j.job_no
FROM taken j LEFT JOIN job_totals t ON rtrim(j.job_no, ' ') = rtrim(t.job_no, ' ')
