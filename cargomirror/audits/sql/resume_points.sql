-- Each group's mark at the start of 2024, with the rows beyond it and those posted behind it since.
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
SELECT
    load_group,
    watermark,
    max(trx_no) AS source_max_trx_no,
    count(*) FILTER (watermark IS NULL OR trx_no > watermark) AS backlog_rows,
    count(*) FILTER (trx_no < watermark AND posted_at >= TIMESTAMP '2024-01-01') AS missed_rows
FROM marked
GROUP BY load_group, watermark
