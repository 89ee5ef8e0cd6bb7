-- The current air and sea documents of both directions.
WITH waybill_per_job AS (
    SELECT * FROM air_waybills WHERE doc_kind = 'air_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
waybills AS (
    SELECT * FROM waybill_per_job
    QUALIFY row_number() OVER (PARTITION BY awb_no ORDER BY trx_no DESC) = 1
),
bill_per_job AS (
    SELECT *, CASE WHEN rtrim(bl_no, ' ') <> '' THEN bl_no END AS bill_key
    FROM sea_bills WHERE doc_kind = 'sea_export'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
),
bills AS (
    SELECT * FROM bill_per_job
    QUALIFY row_number() OVER (PARTITION BY bill_key ORDER BY trx_no DESC) = 1
),
shipments AS (
    SELECT *, awb_no AS document_no, mawb_no AS master_no FROM waybills
    UNION ALL BY NAME
    SELECT *, bl_no AS document_no, obl_no AS master_no FROM bills
    UNION ALL BY NAME
    SELECT *, awb_no AS document_no, mawb_no AS master_no FROM air_waybills WHERE doc_kind = 'air_import'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
    UNION ALL BY NAME
    SELECT *, bl_no AS document_no, obl_no AS master_no FROM sea_bills WHERE doc_kind = 'sea_import'
    QUALIFY row_number() OVER (PARTITION BY job_no ORDER BY trx_no DESC) = 1
)
SELECT
    doc_kind,
    trx_no,
    CASE WHEN rtrim(job_no, ' ') <> '' THEN job_no END AS job_no,
    CASE WHEN rtrim(document_no, ' ') <> '' THEN document_no END AS document_no,
    CASE WHEN rtrim(master_no, ' ') <> '' THEN master_no END AS master_no,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(consignee_name, ' ') <> '' THEN consignee_name END AS consignee_name,
    CASE WHEN rtrim(shipment_type, ' ') <> '' THEN shipment_type END AS shipment_type,
    CASE WHEN rtrim(ship_mode, ' ') <> '' THEN ship_mode END AS ship_mode
FROM shipments
