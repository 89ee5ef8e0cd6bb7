-- Current invoices and payments whose net amount differs from the sum of their lines.
WITH current_docs AS (
    SELECT * FROM finance_docs
    QUALIFY row_number() OVER (PARTITION BY doc_kind, ref_no ORDER BY trx_no DESC) = 1
),
lines AS (
    SELECT doc_kind, trx_no, count(*) AS lines,
           sum(round(IF(doc_kind = 'customer_receipt', receipt_local_amt, local_amt), 2)) AS summed
    FROM finance_lines GROUP BY doc_kind, trx_no
)
SELECT
    doc_kind,
    trx_no,
    CASE doc_kind
        WHEN 'vendor_invoice' THEN round(coalesce(invoice_and_vat_local_amt, 0), 2) - round(coalesce(vat_amt, 0), 2)
        WHEN 'credit_invoice'
            THEN round(coalesce(invoice_and_vat_local_amt, 0), 2) - round(coalesce(total_local_vat_amt, 0), 2)
        WHEN 'customer_receipt' THEN round(coalesce(receipt_local_amt, 0), 2)
    END::DECIMAL(38, 2) AS header_amt,
    coalesce(lines, 0) AS line_count,
    coalesce(summed, 0)::DECIMAL(38, 2) AS line_amt,
    header_amt - line_amt AS difference
FROM current_docs LEFT JOIN lines USING (doc_kind, trx_no)
WHERE difference <> 0
