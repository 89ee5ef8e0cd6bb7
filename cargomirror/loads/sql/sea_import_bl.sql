-- The newest import bill of each job.
SELECT
    trx_no,
    job_no,
    CASE WHEN rtrim(bl_no, ' ') <> '' THEN bl_no END AS bl_no,
    CASE WHEN rtrim(hbl_no, ' ') <> '' THEN hbl_no END AS hbl_no,
    CASE WHEN rtrim(obl_no, ' ') <> '' THEN obl_no END AS obl_no,
    CASE WHEN rtrim(cargo_type, ' ') <> '' THEN cargo_type END AS cargo_type,
    CASE WHEN rtrim(commodity_code, ' ') <> '' THEN commodity_code END AS commodity_code,
    CASE WHEN rtrim(commodity_description, ' ') <> '' THEN commodity_description END AS commodity_description,
    CASE WHEN rtrim(consignee_name, ' ') <> '' THEN consignee_name END AS consignee_name,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(delivery_order_ready_remark, ' ') <> '' THEN delivery_order_ready_remark END
        AS delivery_order_ready_remark,
    CASE WHEN rtrim(origin_name, ' ') <> '' THEN origin_name END AS origin_name,
    CASE WHEN rtrim(port_of_loading_name, ' ') <> '' THEN port_of_loading_name END AS port_of_loading_name,
    CASE WHEN rtrim(dest_name, ' ') <> '' THEN dest_name END AS dest_name,
    CASE WHEN rtrim(port_of_discharge_name, ' ') <> '' THEN port_of_discharge_name END AS port_of_discharge_name,
    CASE WHEN rtrim(place_of_delivery, ' ') <> '' THEN place_of_delivery END AS place_of_delivery,
    nullif(eta_date, TIMESTAMP '1900-01-01') AS eta_date,
    nullif(etd_date, TIMESTAMP '1900-01-01') AS etd_date,
    CASE WHEN rtrim(place_of_receipt, ' ') <> '' THEN place_of_receipt END AS place_of_receipt,
    round(coalesce(master_gross_weight, 0), 2)::DECIMAL(13, 2) AS master_gross_weight,
    round(coalesce(master_pcs, 0), 2)::DECIMAL(13, 2) AS master_pcs,
    round(coalesce(master_volume, 0), 2)::DECIMAL(13, 2) AS master_volume,
    CASE WHEN rtrim(mother_vessel_name, ' ') <> '' THEN mother_vessel_name END AS mother_vessel_name,
    CASE WHEN rtrim(mother_voyage, ' ') <> '' THEN mother_voyage END AS mother_voyage,
    CASE WHEN rtrim(notify_name, ' ') <> '' THEN notify_name END AS notify_name,
    CASE WHEN rtrim(shipment_type, ' ') <> '' THEN shipment_type END AS shipment_type,
    CASE WHEN rtrim(ship_mode, ' ') <> '' THEN ship_mode END AS ship_mode,
    CASE WHEN rtrim(shippingline_code, ' ') <> '' THEN shippingline_code END AS shippingline_code,
    CASE WHEN rtrim(vessel_name, ' ') <> '' THEN vessel_name END AS vessel_name,
    CASE WHEN rtrim(voyage_no, ' ') <> '' THEN voyage_no END AS voyage_no
FROM sea_bills
WHERE doc_kind = 'sea_import'
QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
