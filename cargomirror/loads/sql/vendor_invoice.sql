-- The newest version of each purchase invoice, with its greatest VAT record.
WITH invoices AS (
    SELECT * FROM finance_docs WHERE doc_kind = 'vendor_invoice'
    QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY trx_no DESC) = 1
),
cleansed_records AS (
    SELECT
        rtrim(ref_no, ' ') AS match_key,
        CASE WHEN rtrim(vendor_vat_receipt_no, ' ') <> '' THEN vendor_vat_receipt_no END AS vendor_vat_receipt_no,
        CASE WHEN rtrim(vendor_name, ' ') <> '' THEN vendor_name END AS vendor_name,
        round(coalesce(paid_amt, 0), 2) AS paid_amt,
        round(coalesce(total_exm_amt, 0), 2) AS total_exm_amt,
        round(coalesce(total_std_amt, 0), 2) AS total_std_amt,
        round(coalesce(total_vat_amt, 0), 2) AS total_vat_amt,
        round(coalesce(total_zero_amt, 0), 2) AS total_zero_amt,
        CASE WHEN rtrim(curr_code, ' ') <> '' THEN curr_code END AS curr_code,
        CASE WHEN rtrim(pay_ref_no, ' ') <> '' THEN pay_ref_no END AS pay_ref_no
    FROM vendor_vat_records
),
records AS (
    SELECT DISTINCT ON (match_key) * FROM cleansed_records ORDER BY ALL DESC NULLS LAST
)
SELECT
    trx_no,
    ref_no,
    job_no,
    CASE WHEN rtrim(invoice_no, ' ') <> '' THEN invoice_no END AS invoice_no,
    CASE WHEN rtrim(apply_to_invoice, ' ') <> '' THEN apply_to_invoice END AS apply_to_invoice,
    CASE WHEN rtrim(acc_code, ' ') <> '' THEN acc_code END AS acc_code,
    CASE WHEN rtrim(bank_code, ' ') <> '' THEN bank_code END AS bank_code,
    CASE WHEN rtrim(vat_code, ' ') <> '' THEN vat_code END AS vat_code,
    round(coalesce(vat_amt, 0), 2)::DECIMAL(13, 2) AS vat_amt,
    round(coalesce(invoice_and_vat_local_amt, 0), 2)::DECIMAL(13, 2) AS invoice_and_vat_local_amt,
    nullif(invoice_date, TIMESTAMP '1900-01-01') AS invoice_date,
    CASE WHEN rtrim(voucher_no, ' ') <> '' THEN voucher_no END AS voucher_no,
    CASE WHEN rtrim(voucher_type, ' ') <> '' THEN voucher_type END AS voucher_type,
    vendor_vat_receipt_no,
    vendor_name,
    round(coalesce(paid_amt, 0), 2)::DECIMAL(13, 2) AS paid_amt,
    round(coalesce(records.total_exm_amt, 0), 2)::DECIMAL(13, 2) AS total_exm_amt,
    round(coalesce(records.total_std_amt, 0), 2)::DECIMAL(13, 2) AS total_std_amt,
    round(coalesce(records.total_vat_amt, 0), 2)::DECIMAL(13, 2) AS total_vat_amt,
    round(coalesce(records.total_zero_amt, 0), 2)::DECIMAL(13, 2) AS total_zero_amt,
    curr_code,
    pay_ref_no
FROM invoices LEFT JOIN records ON rtrim(ref_no, ' ') = match_key
