-- Current export waybills with their greatest cost sheet, by airport and flight month.
WITH waybill_per_job AS (
    SELECT * FROM air_waybills WHERE doc_kind = 'air_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
waybills AS (
    SELECT * FROM waybill_per_job
    QUALIFY row_number() OVER (PARTITION BY awb_no ORDER BY trx_no DESC) = 1
),
cleansed_sheets AS (
    SELECT
        rtrim(awb_no, ' ') AS match_key,
        CASE WHEN rtrim(awb_code, ' ') <> '' THEN awb_code END AS awb_code,
        CASE WHEN rtrim(awb_type, ' ') <> '' THEN awb_type END AS awb_type,
        CASE WHEN rtrim(confirm_on_bord, ' ') <> '' THEN confirm_on_bord END AS confirm_on_bord,
        CASE WHEN rtrim(flight_no, ' ') <> '' THEN flight_no END AS flight_no,
        nullif(cs_flight_date, TIMESTAMP '1900-01-01') AS cs_flight_date,
        round(coalesce(cs_charge_weight, 0), 2) AS cs_charge_weight,
        round(coalesce(k_net_amt, 0), 2) AS k_net_amt,
        round(coalesce(l_agent_sell_amt, 0), 2) AS l_agent_sell_amt,
        round(coalesce(m_diff_for_vat, 0), 2) AS m_diff_for_vat,
        round(coalesce(n_adj_cost, 0), 2) AS n_adj_cost,
        round(coalesce(o_adj_sell, 0), 2) AS o_adj_sell,
        CASE WHEN rtrim(voucher_no, ' ') <> '' THEN voucher_no END AS voucher_no
    FROM air_cost_sheets
),
sheets AS (
    SELECT DISTINCT ON (match_key) * FROM cleansed_sheets ORDER BY ALL DESC NULLS LAST
)
SELECT
    CASE WHEN rtrim(airport_dest_name, ' ') <> '' THEN airport_dest_name END AS airport_dest_name,
    date_trunc('month', cs_flight_date)::DATE AS flight_month,
    count(*) AS waybill_count,
    coalesce(sum(cs_charge_weight), 0)::DECIMAL(38, 2) AS charge_weight,
    coalesce(sum(k_net_amt), 0)::DECIMAL(38, 2) AS net_amt,
    coalesce(sum(l_agent_sell_amt), 0)::DECIMAL(38, 2) AS sell_amt,
    sell_amt - net_amt AS margin_amt
FROM waybills LEFT JOIN sheets ON rtrim(awb_no, ' ') = match_key
GROUP BY 1, 2
