-- Costs of live jobs per customer and item, per customer and overall.
WITH live AS (
    SELECT DISTINCT rtrim(job_no, ' ') AS job_no
    FROM freight_jobs WHERE job_no IS NOT NULL AND rtrim(status_code, ' ') <> 'DEL'
),
lines AS (
    SELECT
        rtrim(job_no, ' ') AS job_key,
        CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
        CASE WHEN rtrim(item_code, ' ') <> '' THEN item_code END AS item_code,
        round(coalesce(cost_amt, 0), 2) AS cost_amt
    FROM job_cost_lines WHERE job_key IN (SELECT job_no FROM live)
)
SELECT
    CASE grouping(customer_name, item_code) WHEN 0 THEN 'item' WHEN 1 THEN 'customer' ELSE 'total' END AS grain,
    customer_name,
    item_code,
    count(*) AS line_count,
    count(DISTINCT job_key) AS job_count,
    sum(cost_amt)::DECIMAL(38, 2) AS cost_amt
FROM lines
GROUP BY ROLLUP (customer_name, item_code)
HAVING count(*) > 0
