SELECT job_no, job_type, coalesce(job_type, '') AS cleansed FROM freight_jobs
