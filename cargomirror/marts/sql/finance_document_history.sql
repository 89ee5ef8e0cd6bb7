-- The versions that no higher one was posted with or before, each valid until the next.
WITH ever_current AS (
    SELECT
        doc_kind, ref_no, trx_no, posted_at,
        round(coalesce(IF(doc_kind = 'customer_receipt', receipt_local_amt, invoice_and_vat_local_amt), 0), 2) AS cents
    FROM finance_docs WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt')
    QUALIFY trx_no = max(trx_no) OVER (PARTITION BY doc_kind, ref_no ORDER BY posted_at)
)
SELECT
    doc_kind,
    ref_no,
    (row_number() OVER versions)::INT AS version_no,
    trx_no,
    posted_at AS valid_from,
    lead(posted_at) OVER versions AS valid_to,
    cents::DECIMAL(38, 2) AS amount,
    (cents - lag(cents, 1, 0) OVER versions)::DECIMAL(38, 2) AS amount_change
FROM ever_current
WINDOW versions AS (PARTITION BY doc_kind, ref_no ORDER BY posted_at)
