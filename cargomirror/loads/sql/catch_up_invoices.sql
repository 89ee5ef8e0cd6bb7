-- Customer invoices as runs of ten rows append them.
WITH batched AS (
    SELECT (row_number() OVER (ORDER BY trx_no) - 1) // 10 + 1 AS batch_no, *
    FROM finance_docs WHERE doc_kind = 'credit_invoice'
)
SELECT
    batch_no,
    trx_no,
    ref_no,
    CASE WHEN rtrim(job_no, ' ') <> '' THEN job_no END AS job_no,
    CASE WHEN rtrim(invoice_no, ' ') <> '' THEN invoice_no END AS invoice_no,
    CASE WHEN rtrim(apply_to_invoice, ' ') <> '' THEN apply_to_invoice END AS apply_to_invoice,
    CASE WHEN rtrim(acc_code, ' ') <> '' THEN acc_code END AS acc_code,
    CASE WHEN rtrim(bank_code, ' ') <> '' THEN bank_code END AS bank_code,
    CASE WHEN rtrim(awb_or_bl_no, ' ') <> '' THEN awb_or_bl_no END AS awb_or_bl_no,
    CASE WHEN rtrim(billing_party_code, ' ') <> '' THEN billing_party_code END AS billing_party_code,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(origin_name, ' ') <> '' THEN origin_name END AS origin_name,
    CASE WHEN rtrim(port_of_loading_name, ' ') <> '' THEN port_of_loading_name END AS port_of_loading_name,
    CASE WHEN rtrim(dest_name, ' ') <> '' THEN dest_name END AS dest_name,
    CASE WHEN rtrim(port_of_discharge_name, ' ') <> '' THEN port_of_discharge_name END AS port_of_discharge_name,
    nullif(eta_date, TIMESTAMP '1900-01-01') AS eta_date,
    nullif(etd_date, TIMESTAMP '1900-01-01') AS etd_date,
    round(coalesce(pcs, 0), 2)::DECIMAL(13, 2) AS pcs,
    round(coalesce(invoice_and_vat_local_amt, 0), 2)::DECIMAL(13, 2) AS invoice_and_vat_local_amt,
    round(coalesce(total_exm_amt, 0), 2)::DECIMAL(13, 2) AS total_exm_amt,
    round(coalesce(total_local_vat_amt, 0), 2)::DECIMAL(13, 2) AS total_local_vat_amt,
    round(coalesce(total_std_amt, 0), 2)::DECIMAL(13, 2) AS total_std_amt,
    round(coalesce(total_zero_amt, 0), 2)::DECIMAL(13, 2) AS total_zero_amt,
    CASE WHEN rtrim(shipper_code, ' ') <> '' THEN shipper_code END AS shipper_code,
    CASE WHEN rtrim(vessel_name, ' ') <> '' THEN vessel_name END AS vessel_name
FROM batched
QUALIFY row_number() OVER (PARTITION BY batch_no, ref_no ORDER BY trx_no DESC) = 1
