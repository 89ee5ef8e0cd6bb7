-- Finance headers with lines from a later day.
WITH lines AS (
    SELECT
        doc_kind,
        trx_no,
        l.posted_at::DATE - h.posted_at::DATE AS days_late,
        round(coalesce(IF(doc_kind = 'customer_receipt', l.receipt_local_amt, l.local_amt), 0), 2) AS amount
    FROM finance_lines l JOIN finance_docs h USING (doc_kind, trx_no)
    WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt')
)
SELECT
    doc_kind,
    trx_no,
    count(*) AS line_count,
    count(*) FILTER (days_late > 0) AS late_count,
    (sum(amount) FILTER (days_late > 0))::DECIMAL(38, 2) AS late_amt,
    max(days_late)::INT AS max_days_late
FROM lines
GROUP BY doc_kind, trx_no
HAVING late_count > 0
