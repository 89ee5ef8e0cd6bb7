-- Document numbers that occur in several spellings.
SELECT
    doc_kind,
    translate(rtrim(ref_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ref_key,
    count(DISTINCT ref_no) AS spellings,
    count(*) AS versions,
    max(trx_no) AS latest_trx_no
FROM finance_docs
WHERE doc_kind IN ('vendor_invoice', 'credit_invoice', 'customer_receipt') AND ref_key <> ''
GROUP BY doc_kind, ref_key
HAVING spellings > 1
