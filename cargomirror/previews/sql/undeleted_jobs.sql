SELECT job_no, job_type, status_code FROM freight_jobs WHERE rtrim(status_code, ' ') <> 'DEL'
