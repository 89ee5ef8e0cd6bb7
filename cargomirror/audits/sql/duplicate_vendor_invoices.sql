-- Invoice numbers of a vendor that several current purchase invoices carry.
WITH invoices AS (
    SELECT rtrim(ref_no, ' ') AS match_key, rtrim(invoice_no, ' ') AS invoice_no, trx_no, invoice_and_vat_local_amt
    FROM finance_docs WHERE doc_kind = 'vendor_invoice' AND match_key <> ''
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY trx_no DESC) = 1
),
vendors AS (
    SELECT DISTINCT rtrim(ref_no, ' ') AS match_key, rtrim(vendor_name, ' ') AS vendor_name FROM vendor_vat_records
)
SELECT
    vendor_name,
    invoice_no,
    count(*) AS invoice_count,
    min(trx_no) AS first_trx_no,
    max(trx_no) AS last_trx_no,
    sum(round(coalesce(invoice_and_vat_local_amt, 0), 2))::DECIMAL(38, 2) AS billed_amt
FROM invoices JOIN vendors USING (match_key)
WHERE vendor_name <> '' AND invoice_no <> ''
GROUP BY vendor_name, invoice_no
HAVING invoice_count > 1
