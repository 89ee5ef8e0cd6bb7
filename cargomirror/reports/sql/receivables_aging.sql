-- Open invoice amounts per customer and age band.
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
),
aged AS (
    SELECT *, (SELECT max(posted_at) FROM finance_docs)::DATE - issued_at::DATE AS age FROM invoices
)
SELECT
    nullif(rtrim(customer_name, ' '), '') AS customer_name,
    count(*) AS open_invoices,
    sum(open_amt) AS open_amt,
    sum(IF(age <= 30, open_amt, 0)) AS amt_0_30,
    sum(IF(age > 30 AND age <= 60, open_amt, 0)) AS amt_31_60,
    sum(IF(age > 60 AND age <= 90, open_amt, 0)) AS amt_61_90,
    sum(IF(age > 90, open_amt, 0)) AS amt_over_90
FROM aged
WHERE open_amt > 0
GROUP BY 1
