-- Current invoices less current payments, against all ledger entries of the same reference.
WITH documents AS (
    SELECT ref_no, IF(doc_kind = 'credit_invoice', invoice_and_vat_local_amt, -receipt_local_amt) AS amount
    FROM finance_docs WHERE doc_kind IN ('credit_invoice', 'customer_receipt')
    QUALIFY trx_no = max(trx_no) OVER (PARTITION BY doc_kind, ref_no)
),
documented AS (
    SELECT coalesce(rtrim(ref_no, ' '), '') AS ref, count(*) AS n, sum(round(amount, 2)) AS amount
    FROM documents GROUP BY ref
),
entered AS (
    SELECT coalesce(rtrim(ref_no, ' '), '') AS ref, count(*) AS n, sum(round(local_amt, 2)) AS amount
    FROM finance_docs WHERE doc_kind = 'sales_ledger' GROUP BY ref
)
SELECT
    nullif(ref, '') AS ref_no,
    coalesce(d.n, 0) AS document_count,
    coalesce(e.n, 0) AS entry_count,
    coalesce(d.amount, 0)::DECIMAL(38, 2) AS document_amt,
    coalesce(e.amount, 0)::DECIMAL(38, 2) AS ledger_amt,
    (ledger_amt - document_amt)::DECIMAL(38, 2) AS difference,
    CASE
        WHEN ref = '' THEN 'no_reference'
        WHEN e.n IS NULL THEN 'not_posted'
        WHEN d.n IS NULL THEN 'no_document'
        WHEN difference <> 0 THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM documented d FULL JOIN entered e USING (ref)
