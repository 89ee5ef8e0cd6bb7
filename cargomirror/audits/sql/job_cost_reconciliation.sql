-- Each live job's recorded cost against its cost lines.
WITH live AS (
    SELECT DISTINCT rtrim(job_no, ' ') AS job_no
    FROM freight_jobs WHERE job_no IS NOT NULL AND rtrim(status_code, ' ') <> 'DEL'
),
recorded AS (
    SELECT rtrim(job_no, ' ') AS job_no, max(round(coalesce(total_cost_amt, 0), 2))::DECIMAL(38, 2) AS recorded_cost
    FROM job_totals GROUP BY 1
),
lines AS (
    SELECT rtrim(job_no, ' ') AS job_no, count(*) AS lines, sum(round(cost_amt, 2)) AS summed
    FROM job_cost_lines GROUP BY 1
)
SELECT
    job_no,
    recorded_cost,
    coalesce(lines, 0) AS line_count,
    coalesce(summed, 0)::DECIMAL(38, 2) AS line_cost,
    recorded_cost - line_cost AS difference
FROM live LEFT JOIN recorded USING (job_no) LEFT JOIN lines USING (job_no)
