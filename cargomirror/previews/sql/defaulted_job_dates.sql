SELECT job_no, job_date, coalesce(job_date, TIMESTAMP '1900-01-01') AS cleansed FROM freight_jobs
