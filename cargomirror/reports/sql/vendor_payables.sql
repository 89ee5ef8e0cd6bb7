-- Current purchase invoices with their greatest VAT record, by vendor and currency.
WITH current_docs AS (
    SELECT * FROM finance_docs
    QUALIFY row_number() OVER (PARTITION BY doc_kind, ref_no ORDER BY trx_no DESC) = 1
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
    vendor_name,
    curr_code,
    count(*) AS invoice_count,
    sum(round(coalesce(invoice_and_vat_local_amt, 0), 2))::DECIMAL(38, 2) AS billed_amt,
    coalesce(sum(paid_amt), 0)::DECIMAL(38, 2) AS paid_amt,
    (billed_amt - coalesce(sum(paid_amt), 0))::DECIMAL(38, 2) AS open_amt
FROM current_docs LEFT JOIN records ON rtrim(ref_no, ' ') = match_key
WHERE doc_kind = 'vendor_invoice'
GROUP BY vendor_name, curr_code
