-- The newest import waybill of each job.
SELECT
    trx_no,
    job_no,
    awb_no,
    CASE WHEN rtrim(mawb_no, ' ') <> '' THEN mawb_no END AS mawb_no,
    CASE WHEN rtrim(hawb_no, ' ') <> '' THEN hawb_no END AS hawb_no,
    nullif(arrival_date_time, TIMESTAMP '1900-01-01') AS arrival_date_time,
    round(coalesce(available_pcs, 0), 2)::DECIMAL(13, 2) AS available_pcs,
    round(coalesce(charge_weight, 0), 2)::DECIMAL(13, 2) AS charge_weight,
    CASE WHEN rtrim(commodity_description, ' ') <> '' THEN commodity_description END AS commodity_description,
    CASE WHEN rtrim(consignee_name, ' ') <> '' THEN consignee_name END AS consignee_name,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(delivery_agent_name, ' ') <> '' THEN delivery_agent_name END AS delivery_agent_name,
    nullif(job_date, TIMESTAMP '1900-01-01') AS job_date,
    CASE WHEN rtrim(origin_name, ' ') <> '' THEN origin_name END AS origin_name,
    CASE WHEN rtrim(shipment_type, ' ') <> '' THEN shipment_type END AS shipment_type,
    CASE WHEN rtrim(ship_mode, ' ') <> '' THEN ship_mode END AS ship_mode,
    CASE WHEN rtrim(shipper_name, ' ') <> '' THEN shipper_name END AS shipper_name
FROM air_waybills
WHERE doc_kind = 'air_import'
QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
