-- Ten job rows past as many as were created before 2024, plus 17.
WITH stored AS (
    SELECT count(*) AS last_id FROM freight_jobs WHERE create_date_time < TIMESTAMP '2024-01-01'
),
passed AS (
    SELECT job_no FROM freight_jobs
    QUALIFY row_number() OVER (ORDER BY job_no NULLS LAST) <= (SELECT last_id + 17 FROM stored)
)
SELECT (SELECT last_id FROM stored) + row_number() OVER (ORDER BY j.job_no) AS id, j.job_no
FROM freight_jobs j LEFT JOIN job_totals t ON rtrim(j.job_no, ' ') = rtrim(t.job_no, ' ')
WHERE rtrim(status_code, ' ') <> 'DEL' AND rtrim(j.job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM passed)
ORDER BY id
LIMIT 10
