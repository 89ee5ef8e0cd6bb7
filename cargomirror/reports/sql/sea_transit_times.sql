-- Transit days of each job's newest import bill, by lane.
WITH bills AS (
    SELECT *, (eta_date::DATE - etd_date::DATE)::INT AS days FROM sea_bills WHERE doc_kind = 'sea_import'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
)
SELECT
    CASE WHEN rtrim(port_of_loading_name, ' ') <> '' THEN port_of_loading_name END AS port_of_loading_name,
    CASE WHEN rtrim(port_of_discharge_name, ' ') <> '' THEN port_of_discharge_name END AS port_of_discharge_name,
    count(*) AS bill_count,
    min(days) AS min_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days,
    avg(days) AS mean_days
FROM bills
WHERE days >= 0 AND etd_date::DATE <> DATE '1900-01-01' AND eta_date::DATE <> DATE '1900-01-01'
GROUP BY 1, 2
