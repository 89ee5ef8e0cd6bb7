-- The cost lines of the jobs that a first load takes.
WITH skipped AS (
    SELECT job_no FROM freight_jobs WHERE job_no IS NOT NULL ORDER BY job_no LIMIT 17
),
jobs AS (
    SELECT * FROM freight_jobs
    WHERE job_no IS NOT NULL
      AND rtrim(status_code, ' ') <> 'DEL'
      AND rtrim(job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM skipped)
)
SELECT
    job_no,
    line_item_no,
    item_code,
    CASE WHEN rtrim(description, ' ') <> '' THEN description END AS description,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(cost_acc_code, ' ') <> '' THEN cost_acc_code END AS cost_acc_code,
    round(coalesce(cost_amt, 0), 2)::DECIMAL(13, 2) AS cost_amt,
    CASE WHEN rtrim(cost_curr_code, ' ') <> '' THEN cost_curr_code END AS cost_curr_code,
    CASE WHEN rtrim(cost_vat_code, ' ') <> '' THEN cost_vat_code END AS cost_vat_code
FROM job_cost_lines
WHERE rtrim(job_no, ' ') IN (SELECT rtrim(job_no, ' ') FROM jobs)
