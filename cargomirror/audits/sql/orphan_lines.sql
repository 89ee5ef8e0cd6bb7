-- Lines without any header, counted per parent key.
WITH orphans (load_group, parent_no, parent_trx_no) AS (
    SELECT 'job', rtrim(l.job_no, ' '), NULL::BIGINT
    FROM job_cost_lines l ANTI JOIN freight_jobs h ON rtrim(l.job_no, ' ') = rtrim(h.job_no, ' ')
    UNION ALL
    SELECT doc_kind, rtrim(l.awb_no, ' '), NULL FROM cargo_lines l
    ANTI JOIN air_waybills h ON l.doc_kind = h.doc_kind AND rtrim(l.awb_no, ' ') = rtrim(h.awb_no, ' ')
    WHERE l.doc_kind = 'air_export'
    UNION ALL
    SELECT doc_kind, rtrim(l.bl_no, ' '), NULL FROM cargo_lines l
    ANTI JOIN sea_bills h ON l.doc_kind = h.doc_kind AND rtrim(l.bl_no, ' ') = rtrim(h.bl_no, ' ')
    WHERE l.doc_kind = 'sea_export'
    UNION ALL
    SELECT doc_kind, NULL, trx_no FROM cargo_lines ANTI JOIN sea_bills USING (doc_kind, trx_no)
    WHERE doc_kind = 'sea_import'
    UNION ALL
    SELECT doc_kind, NULL, trx_no FROM finance_lines ANTI JOIN finance_docs USING (doc_kind, trx_no)
    WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt')
)
SELECT *, count(*) AS line_count FROM orphans GROUP BY ALL
