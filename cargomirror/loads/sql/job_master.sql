-- Live jobs past the skipped ones, once per row of totals, numbered in the order of all their columns.
WITH skipped AS (
    SELECT job_no FROM freight_jobs WHERE job_no IS NOT NULL ORDER BY job_no LIMIT 17
),
jobs AS (
    SELECT * FROM freight_jobs
    WHERE job_no IS NOT NULL
      AND rtrim(status_code, ' ') <> 'DEL'
      AND rtrim(job_no, ' ') NOT IN (SELECT rtrim(job_no, ' ') FROM skipped)
),
cleansed AS (
    SELECT
        j.job_no,
        coalesce(job_type, '') AS job_type,
        coalesce(job_date, TIMESTAMP '1900-01-01') AS job_date,
        coalesce(shipment_type, '') AS shipment_type,
        round(coalesce(total_sales_amt, 0), 2)::DECIMAL(13, 2) AS total_sales_amt,
        round(coalesce(total_cost_amt, 0), 2)::DECIMAL(13, 2) AS total_cost_amt,
        round(coalesce(total_p_sales_amt, 0), 2)::DECIMAL(13, 2) AS total_p_sales_amt,
        round(coalesce(total_p_cost_amt, 0), 2)::DECIMAL(13, 2) AS total_p_cost_amt,
        round(coalesce(total_cbm, 0), 2)::DECIMAL(13, 2) AS total_cbm,
        round(coalesce(total_profit_amt, 0), 2)::DECIMAL(13, 2) AS total_profit_amt,
        round(coalesce(total_profit_percent, 0), 2)::DECIMAL(13, 2) AS total_profit_percent,
        round(coalesce(total_profit_per_cbm, 0), 2)::DECIMAL(13, 2) AS total_profit_per_cbm,
        create_date_time
    FROM jobs j LEFT JOIN job_totals t ON rtrim(j.job_no, ' ') = rtrim(t.job_no, ' ')
)
SELECT *, row_number() OVER (
    ORDER BY job_no, job_type, job_date, shipment_type, total_sales_amt, total_cost_amt, total_p_sales_amt,
        total_p_cost_amt, total_cbm, total_profit_amt, total_profit_percent, total_profit_per_cbm,
        create_date_time NULLS FIRST
) AS id
FROM cleansed
