-- The joined rows that each group's first limited run of 2024 reads.
WITH group_rows AS (
    SELECT doc_kind AS load_group, * FROM air_waybills WHERE doc_kind IN ('air_export', 'air_import')
    UNION ALL BY NAME
    SELECT doc_kind AS load_group, * FROM sea_bills WHERE doc_kind IN ('sea_export', 'sea_import')
    UNION ALL BY NAME
    SELECT 'customs' AS load_group, * FROM customs_approvals WHERE booking_no IS NOT NULL
    UNION ALL BY NAME
    SELECT doc_kind AS load_group, * FROM finance_docs
    WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt', 'sales_ledger')
),
marked AS (
    SELECT *, max(trx_no) FILTER (posted_at < TIMESTAMP '2024-01-01') OVER (PARTITION BY load_group) AS watermark
    FROM group_rows
)
SELECT load_group, (row_number() OVER (PARTITION BY load_group ORDER BY trx_no))::INT AS slot, trx_no
FROM marked h
LEFT JOIN (SELECT 'air_export' AS owner, awb_no FROM air_cost_sheets) s
    ON load_group = s.owner AND rtrim(h.awb_no, ' ') = rtrim(s.awb_no, ' ')
LEFT JOIN (SELECT 'sea_export' AS owner, booking_no FROM sea_bookings) b
    ON load_group = b.owner AND rtrim(h.booking_no, ' ') = rtrim(b.booking_no, ' ')
LEFT JOIN (SELECT 'vendor_invoice' AS owner, ref_no FROM vendor_vat_records) v
    ON load_group = v.owner AND rtrim(h.ref_no, ' ') = rtrim(v.ref_no, ' ')
WHERE watermark IS NULL OR trx_no > watermark
QUALIFY slot <= IF(load_group = 'sea_import', 20, 10)
