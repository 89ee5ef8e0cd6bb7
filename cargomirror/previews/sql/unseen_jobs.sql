SELECT job_no, create_date_time, status_code
FROM freight_jobs j
WHERE job_no IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM freight_jobs known
    WHERE known.create_date_time < TIMESTAMP '2024-01-01' AND rtrim(known.job_no, ' ') = rtrim(j.job_no, ' ')
)
