-- Each loaded job with its costs. The ids are those of a stream that arrives as one batch.
WITH skipped AS (
    SELECT job_no FROM freight_jobs WHERE job_no IS NOT NULL ORDER BY job_no LIMIT 17
),
jobs AS (
    SELECT * FROM freight_jobs
    WHERE job_no IS NOT NULL
      AND rtrim(status_code, ' ') <> 'DEL'
      AND rtrim(job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM skipped)
),
numbered AS (
    SELECT rtrim(j.job_no, ' ') AS job_no, row_number() OVER (ORDER BY j.job_no) AS id
    FROM jobs j LEFT JOIN job_totals t ON rtrim(j.job_no, ' ') = rtrim(t.job_no, ' ')
),
stored AS (
    SELECT job_no, min(id) AS first_id FROM numbered GROUP BY job_no
)
SELECT s.job_no, first_id, count(l.job_no) AS line_count,
       sum(round(coalesce(cost_amt, 0), 2))::DECIMAL(38, 2) AS cost_amt
FROM stored s LEFT JOIN job_cost_lines l ON s.job_no = rtrim(l.job_no, ' ')
GROUP BY s.job_no, first_id
