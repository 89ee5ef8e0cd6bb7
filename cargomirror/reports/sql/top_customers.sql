-- The ten largest customers of each year.
WITH current_docs AS (
    SELECT * FROM finance_docs
    QUALIFY row_number() OVER (PARTITION BY doc_kind, ref_no ORDER BY trx_no DESC) = 1
),
per_customer AS (
    SELECT
        year(posted_at)::INT AS invoice_year,
        rtrim(customer_name, ' ') AS customer_name,
        count(*) AS invoice_count,
        sum(round(coalesce(invoice_and_vat_local_amt, 0), 2))::DECIMAL(38, 2) AS invoiced_amt
    FROM current_docs
    WHERE doc_kind = 'credit_invoice' AND rtrim(customer_name, ' ') <> ''
    GROUP BY 1, 2
)
SELECT
    invoice_year,
    (row_number() OVER (PARTITION BY invoice_year ORDER BY invoiced_amt DESC, customer_name))::INT AS customer_rank,
    customer_name,
    invoice_count,
    invoiced_amt,
    invoiced_amt::DOUBLE / nullif(sum(invoiced_amt) OVER (PARTITION BY invoice_year), 0)::DOUBLE AS year_share
FROM per_customer
QUALIFY customer_rank <= 10
