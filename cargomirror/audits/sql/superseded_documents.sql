-- Headers that lose on their group's first key, and survivors that lose on its second.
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
first_keys AS (
    SELECT *, 'job_no' AS dropped_on, job_no AS key FROM group_rows WHERE load_group SIMILAR TO '(air|sea)_.*'
    UNION ALL
    SELECT *, 'booking_no', booking_no FROM group_rows WHERE load_group = 'customs'
    UNION ALL
    SELECT *, 'ref_no', ref_no FROM group_rows
    WHERE load_group IN ('vendor_invoice', 'credit_invoice', 'customer_receipt')
),
first_pass AS (
    SELECT *, max(trx_no) OVER (PARTITION BY load_group, key) AS superseded_by FROM first_keys
),
second_keys AS (
    SELECT load_group, trx_no, 'awb_no' AS dropped_on, awb_no AS key
    FROM first_pass WHERE load_group = 'air_export' AND trx_no = superseded_by
    UNION ALL
    SELECT load_group, trx_no, 'bl_no', CASE WHEN rtrim(bl_no, ' ') <> '' THEN bl_no END
    FROM first_pass WHERE load_group = 'sea_export' AND trx_no = superseded_by
)
SELECT load_group, trx_no, dropped_on, superseded_by FROM first_pass WHERE trx_no < superseded_by
UNION ALL
SELECT load_group, trx_no, dropped_on, max(trx_no) OVER (PARTITION BY load_group, key) AS superseded_by
FROM second_keys QUALIFY trx_no < superseded_by
