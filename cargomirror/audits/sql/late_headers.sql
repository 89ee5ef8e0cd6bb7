-- Headers below the highest trx_no of their group's earlier days.
WITH group_rows AS (
    SELECT doc_kind AS load_group, * FROM air_waybills WHERE doc_kind IN ('air_export', 'air_import')
    UNION ALL BY NAME
    SELECT doc_kind AS load_group, * FROM sea_bills WHERE doc_kind IN ('sea_export', 'sea_import')
    UNION ALL BY NAME
    SELECT 'customs' AS load_group, * FROM customs_approvals WHERE booking_no IS NOT NULL
    UNION ALL BY NAME
    SELECT doc_kind AS load_group, * FROM finance_docs
    WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt', 'sales_ledger')
)
SELECT load_group, trx_no, posted_at, max(trx_no) OVER earlier_days AS watermark
FROM group_rows
WINDOW earlier_days AS (
    PARTITION BY load_group ORDER BY posted_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY trx_no < watermark
