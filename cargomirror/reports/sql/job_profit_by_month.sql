-- Totals of live jobs by month and type.
WITH jobs AS (
    SELECT DISTINCT ON (job_key) rtrim(job_no, ' ') AS job_key, job_date, coalesce(job_type, '') AS job_type
    FROM freight_jobs WHERE job_no IS NOT NULL AND rtrim(status_code, ' ') <> 'DEL'
    ORDER BY ALL DESC NULLS LAST
),
totals AS (
    SELECT DISTINCT ON (job_key)
        rtrim(job_no, ' ') AS job_key,
        round(coalesce(total_sales_amt, 0), 2) AS sales,
        round(coalesce(total_cost_amt, 0), 2) AS cost,
        round(coalesce(total_profit_amt, 0), 2) AS profit
    FROM job_totals
    ORDER BY ALL DESC
)
SELECT
    date_trunc('month', nullif(job_date, TIMESTAMP '1900-01-01'))::DATE AS job_month,
    job_type,
    count(*) AS job_count,
    coalesce(sum(sales), 0)::DECIMAL(38, 2) AS sales_amt,
    coalesce(sum(cost), 0)::DECIMAL(38, 2) AS cost_amt,
    coalesce(sum(profit), 0)::DECIMAL(38, 2) AS profit_amt,
    profit_amt::DOUBLE / nullif(sales_amt, 0)::DOUBLE AS margin
FROM jobs LEFT JOIN totals USING (job_key)
GROUP BY job_month, job_type
