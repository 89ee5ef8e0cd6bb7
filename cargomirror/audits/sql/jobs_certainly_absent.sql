-- Job rows that are NOT IN the job numbers of the totals, and of the cost lines.
SELECT 'job_totals' AS key_list, job_no, status_code FROM freight_jobs
WHERE rtrim(job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM job_totals)
UNION ALL
SELECT 'job_cost_lines', job_no, status_code FROM freight_jobs
WHERE rtrim(job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM job_cost_lines)
