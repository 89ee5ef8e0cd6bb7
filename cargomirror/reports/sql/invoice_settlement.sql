-- Current customer invoices with the payments on any of their versions.
WITH versions AS (
    SELECT *, max(trx_no) OVER invoice AS current_trx_no, min(posted_at) OVER invoice AS issued_at
    FROM finance_docs WHERE doc_kind = 'credit_invoice'
    WINDOW invoice AS (PARTITION BY ref_no)
),
payments AS (
    SELECT current_trx_no AS trx_no, count(*) AS payments, sum(round(l.receipt_local_amt, 2)) AS paid
    FROM finance_lines l JOIN versions v ON l.paid_invoice_trx_no = v.trx_no
    WHERE l.doc_kind = 'customer_receipt'
      AND l.trx_no IN (SELECT max(trx_no) FROM finance_docs WHERE doc_kind = 'customer_receipt' GROUP BY ref_no)
    GROUP BY current_trx_no
),
invoices AS (
    SELECT
        *,
        round(coalesce(invoice_and_vat_local_amt, 0), 2)::DECIMAL(38, 2) AS invoiced_amt,
        coalesce(paid, 0)::DECIMAL(38, 2) AS paid_amt,
        invoiced_amt - paid_amt AS open_amt
    FROM versions LEFT JOIN payments USING (trx_no)
    WHERE trx_no = current_trx_no
)
SELECT
    trx_no, ref_no, invoiced_amt, coalesce(payments, 0) AS payment_count, paid_amt, open_amt,
    CASE sign(open_amt) WHEN 1 THEN 'open' WHEN 0 THEN 'settled' ELSE 'credit' END AS status
FROM invoices
