-- Current payments by month, bank and mode.
WITH current_docs AS (
    SELECT * FROM finance_docs
    QUALIFY row_number() OVER (PARTITION BY doc_kind, ref_no ORDER BY trx_no DESC) = 1
)
SELECT
    date_trunc('month', nullif(receipt_date, TIMESTAMP '1900-01-01'))::DATE AS receipt_month,
    CASE WHEN rtrim(bank_code, ' ') <> '' THEN bank_code END AS bank_code,
    CASE WHEN rtrim(pay_mode, ' ') <> '' THEN pay_mode END AS pay_mode,
    count(*) AS receipt_count,
    sum(round(coalesce(receipt_local_amt, 0), 2))::DECIMAL(38, 2) AS received_amt,
    count(DISTINCT nullif(rtrim(customer_name, ' '), '')) AS payer_count
FROM current_docs
WHERE doc_kind = 'customer_receipt'
GROUP BY 1, 2, 3
