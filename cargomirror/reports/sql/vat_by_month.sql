-- VAT of current sales and purchase invoices by month.
WITH current_docs AS (
    SELECT * FROM finance_docs
    QUALIFY row_number() OVER (PARTITION BY doc_kind, ref_no ORDER BY trx_no DESC) = 1
),
invoices AS (
    SELECT *, doc_kind = 'credit_invoice' AS sale
    FROM current_docs WHERE doc_kind IN ('credit_invoice', 'vendor_invoice')
)
SELECT
    date_trunc('month', posted_at)::DATE AS posted_month,
    coalesce(sum(round(total_std_amt, 2)) FILTER (sale), 0)::DECIMAL(38, 2) AS std_sales,
    coalesce(sum(round(total_zero_amt, 2)) FILTER (sale), 0)::DECIMAL(38, 2) AS zero_sales,
    coalesce(sum(round(total_exm_amt, 2)) FILTER (sale), 0)::DECIMAL(38, 2) AS exempt_sales,
    coalesce(sum(round(total_local_vat_amt, 2)) FILTER (sale), 0)::DECIMAL(38, 2) AS output_vat,
    coalesce(sum(round(vat_amt, 2)) FILTER (NOT sale), 0)::DECIMAL(38, 2) AS input_vat,
    output_vat - input_vat AS net_vat
FROM invoices
GROUP BY posted_month
