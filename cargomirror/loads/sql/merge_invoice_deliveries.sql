-- The current customer invoices, and what the delivery of 2024 did to each.
WITH versions AS (
    SELECT *, bool_or(posted_at < TIMESTAMP '2024-01-01') OVER (PARTITION BY ref_no) AS known_before
    FROM finance_docs WHERE doc_kind = 'credit_invoice'
)
SELECT
    ref_no,
    trx_no,
    round(coalesce(invoice_and_vat_local_amt, 0), 2)::DECIMAL(13, 2) AS invoice_and_vat_local_amt,
    (SELECT count(*) FROM finance_lines l WHERE l.doc_kind = v.doc_kind AND l.trx_no = v.trx_no) AS line_count,
    CASE
        WHEN posted_at < TIMESTAMP '2024-01-01' THEN 'unchanged'
        WHEN known_before THEN 'updated'
        ELSE 'inserted'
    END AS last_change
FROM versions v
QUALIFY row_number() OVER (PARTITION BY ref_no ORDER BY trx_no DESC) = 1
