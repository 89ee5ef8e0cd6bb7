-- Source, dropped and loaded amounts per kind and month.
WITH judged AS (
    SELECT
        doc_kind,
        date_trunc('month', posted_at)::DATE AS posted_month,
        coalesce(CASE doc_kind
            WHEN 'customer_receipt' THEN receipt_local_amt
            WHEN 'sales_ledger' THEN local_amt
            ELSE invoice_and_vat_local_amt
        END, 0) AS amount,
        doc_kind = 'sales_ledger' OR trx_no = max(trx_no) OVER (PARTITION BY doc_kind, ref_no) AS loaded
    FROM finance_docs
    WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt', 'sales_ledger')
)
SELECT
    doc_kind,
    posted_month,
    count(*) AS source_rows,
    sum(amount)::DECIMAL(38, 4) AS source_amt,
    coalesce(sum(amount) FILTER (NOT loaded), 0)::DECIMAL(38, 4) AS dropped_amt,
    count(*) FILTER (loaded) AS loaded_rows,
    coalesce(sum(round(amount, 2)) FILTER (loaded), 0)::DECIMAL(38, 2) AS loaded_amt,
    source_amt - dropped_amt - loaded_amt::DECIMAL(38, 4) AS rounding_gap
FROM judged
GROUP BY doc_kind, posted_month
