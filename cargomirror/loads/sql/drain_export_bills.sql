-- Export bills as runs of ten joined rows append them, found by making one run after another.
WITH RECURSIVE cleansed_bookings AS (
    SELECT
        rtrim(booking_no, ' ') AS match_key,
        nullif(booking_date_time, TIMESTAMP '1900-01-01') AS booking_date_time,
        CASE WHEN rtrim(booking_customer_name, ' ') <> '' THEN booking_customer_name END AS booking_customer_name,
        CASE WHEN rtrim(booking_seq_no, ' ') <> '' THEN booking_seq_no END AS booking_seq_no,
        CASE WHEN rtrim(delivery_type, ' ') <> '' THEN delivery_type END AS delivery_type,
        nullif(eta_date, TIMESTAMP '1900-01-01') AS eta_date
    FROM sea_bookings
),
joined AS MATERIALIZED (
    SELECT
        trx_no,
        job_no,
        CASE WHEN rtrim(booking_no, ' ') <> '' THEN booking_no END AS booking_no,
        CASE WHEN rtrim(bl_no, ' ') <> '' THEN bl_no END AS bl_no,
        CASE WHEN rtrim(bl_issue_place, ' ') <> '' THEN bl_issue_place END AS bl_issue_place,
        nullif(bl_issue_date, TIMESTAMP '1900-01-01') AS bl_issue_date,
        CASE WHEN rtrim(obl_no, ' ') <> '' THEN obl_no END AS obl_no,
        CASE WHEN rtrim(original_bl_no, ' ') <> '' THEN original_bl_no END AS original_bl_no,
        CASE WHEN rtrim(booking_container, ' ') <> '' THEN booking_container END AS booking_container,
        booking_date_time,
        booking_customer_name,
        booking_seq_no,
        CASE WHEN rtrim(commodity_description, ' ') <> '' THEN commodity_description END AS commodity_description,
        CASE WHEN rtrim(consignee_name, ' ') <> '' THEN consignee_name END AS consignee_name,
        CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
        CASE WHEN rtrim(delivery_agent_name, ' ') <> '' THEN delivery_agent_name END AS delivery_agent_name,
        b.delivery_type,
        CASE WHEN rtrim(dest_cargo_type, ' ') <> '' THEN dest_cargo_type END AS dest_cargo_type,
        CASE WHEN rtrim(origin_name, ' ') <> '' THEN origin_name END AS origin_name,
        CASE WHEN rtrim(port_of_loading_name, ' ') <> '' THEN port_of_loading_name END AS port_of_loading_name,
        CASE WHEN rtrim(dest_name, ' ') <> '' THEN dest_name END AS dest_name,
        CASE WHEN rtrim(port_of_discharge_name, ' ') <> '' THEN port_of_discharge_name END AS port_of_discharge_name,
        CASE WHEN rtrim(place_of_delivery, ' ') <> '' THEN place_of_delivery END AS place_of_delivery,
        b.eta_date,
        nullif(etd_date, TIMESTAMP '1900-01-01') AS etd_date,
        CASE WHEN rtrim(place_of_receipt, ' ') <> '' THEN place_of_receipt END AS place_of_receipt,
        CASE WHEN rtrim(mother_vessel_name, ' ') <> '' THEN mother_vessel_name END AS mother_vessel_name,
        CASE WHEN rtrim(vessel_name, ' ') <> '' THEN vessel_name END AS vessel_name,
        CASE WHEN rtrim(shipment_type, ' ') <> '' THEN shipment_type END AS shipment_type,
        CASE WHEN rtrim(ship_mode, ' ') <> '' THEN ship_mode END AS ship_mode,
        CASE WHEN rtrim(shipper_name, ' ') <> '' THEN shipper_name END AS shipper_name,
        CASE WHEN rtrim(voyage_no, ' ') <> '' THEN voyage_no END AS voyage_no,
        CASE WHEN rtrim(yard_name, ' ') <> '' THEN yard_name END AS yard_name,
        row_number() OVER (
            ORDER BY trx_no, booking_date_time NULLS FIRST, booking_customer_name NULLS FIRST,
                booking_seq_no NULLS FIRST, b.delivery_type NULLS FIRST, b.eta_date NULLS FIRST
        ) AS place
    FROM sea_bills LEFT JOIN cleansed_bookings b ON rtrim(booking_no, ' ') = match_key
    WHERE doc_kind = 'sea_export'
),
-- The next run starts after all joined rows of the bill that has this run's tenth row.
runs (batch_no, first_place) AS (
    SELECT 1::BIGINT, 1::BIGINT
    UNION ALL
    SELECT batch_no + 1, (SELECT max(place) + 1 FROM joined WHERE trx_no = tenth.trx_no)
    FROM runs JOIN joined tenth ON place = first_place + 9
),
per_job AS (
    SELECT batch_no, joined.* FROM runs JOIN joined ON place BETWEEN first_place AND first_place + 9
    QUALIFY place = max(place) OVER (PARTITION BY batch_no, job_no)
)
SELECT
    * EXCLUDE (place),
    (
        SELECT count(*) FROM cargo_lines l
        WHERE l.doc_kind = 'sea_export' AND rtrim(l.bl_no, ' ') = rtrim(per_job.bl_no, ' ')
    ) AS line_count
FROM per_job
QUALIFY place = max(place) OVER (PARTITION BY batch_no, bl_no)
