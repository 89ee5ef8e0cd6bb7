-- Payments as a run at the start of 2024 and a later one append them.
WITH receipts AS (
    SELECT * FROM finance_docs WHERE doc_kind = 'customer_receipt'
),
first_run AS (
    SELECT * FROM receipts WHERE posted_at < TIMESTAMP '2024-01-01'
),
taken AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL
    SELECT 2, * FROM receipts WHERE coalesce(trx_no > (SELECT max(trx_no) FROM first_run), true)
)
SELECT
    run_no,
    trx_no,
    ref_no,
    CASE WHEN rtrim(bank_acc_code, ' ') <> '' THEN bank_acc_code END AS bank_acc_code,
    CASE WHEN rtrim(bank_code, ' ') <> '' THEN bank_code END AS bank_code,
    CASE WHEN rtrim(bill_collector_code, ' ') <> '' THEN bill_collector_code END AS bill_collector_code,
    CASE WHEN rtrim(cheque_no, ' ') <> '' THEN cheque_no END AS cheque_no,
    CASE WHEN rtrim(customer_name, ' ') <> '' THEN customer_name END AS customer_name,
    CASE WHEN rtrim(pay_mode, ' ') <> '' THEN pay_mode END AS pay_mode,
    CASE WHEN rtrim(receipt_no, ' ') <> '' THEN receipt_no END AS receipt_no,
    CASE WHEN rtrim(receipt_type, ' ') <> '' THEN receipt_type END AS receipt_type,
    round(coalesce(receipt_local_amt, 0), 2)::DECIMAL(13, 2) AS receipt_local_amt,
    nullif(receipt_date, TIMESTAMP '1900-01-01') AS receipt_date
FROM taken
QUALIFY row_number() OVER (PARTITION BY run_no, ref_no ORDER BY trx_no DESC) = 1
