-- The newest export waybill per job and then per number, with its greatest cost sheet.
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
    trx_no,
    job_no,
    awb_no,
    awb_code,
    awb_type,
    CASE WHEN rtrim(mawb_no, ' ') <> '' THEN mawb_no END AS mawb_no,
    CASE WHEN rtrim(agent_code, ' ') <> '' THEN agent_code END AS agent_code,
    CASE WHEN rtrim(airport_dest_name, ' ') <> '' THEN airport_dest_name END AS airport_dest_name,
    CASE WHEN rtrim(dest_name, ' ') <> '' THEN dest_name END AS dest_name,
    nullif(arrival_date_time, TIMESTAMP '1900-01-01') AS arrival_date_time,
    CASE WHEN rtrim(booking_no, ' ') <> '' THEN booking_no END AS booking_no,
    CASE WHEN rtrim(consignee_name, ' ') <> '' THEN consignee_name END AS consignee_name,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(delivery_agent_name, ' ') <> '' THEN delivery_agent_name END AS delivery_agent_name,
    CASE WHEN rtrim(delivery_type, ' ') <> '' THEN delivery_type END AS delivery_type,
    CASE WHEN rtrim(shipment_type, ' ') <> '' THEN shipment_type END AS shipment_type,
    CASE WHEN rtrim(ship_mode, ' ') <> '' THEN ship_mode END AS ship_mode,
    CASE WHEN rtrim(shipper_name, ' ') <> '' THEN shipper_name END AS shipper_name,
    round(coalesce(dimension, 0), 2)::DECIMAL(13, 2) AS dimension,
    CASE WHEN rtrim(dim_type, ' ') <> '' THEN dim_type END AS dim_type,
    round(coalesce(pcs, 0), 2)::DECIMAL(13, 2) AS pcs,
    confirm_on_bord,
    flight_no,
    cs_flight_date,
    round(coalesce(cs_charge_weight, 0), 2)::DECIMAL(13, 2) AS cs_charge_weight,
    round(coalesce(k_net_amt, 0), 2)::DECIMAL(13, 2) AS k_net_amt,
    round(coalesce(l_agent_sell_amt, 0), 2)::DECIMAL(13, 2) AS l_agent_sell_amt,
    round(coalesce(m_diff_for_vat, 0), 2)::DECIMAL(13, 2) AS m_diff_for_vat,
    round(coalesce(n_adj_cost, 0), 2)::DECIMAL(13, 2) AS n_adj_cost,
    round(coalesce(o_adj_sell, 0), 2)::DECIMAL(13, 2) AS o_adj_sell,
    voucher_no
FROM waybills LEFT JOIN sheets ON rtrim(awb_no, ' ') = match_key
