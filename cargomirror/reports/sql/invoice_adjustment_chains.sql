-- Chains found by walking down from every root, one step at a time.
WITH RECURSIVE invoices AS MATERIALIZED (
    SELECT
        rtrim(invoice_no, ' ') AS node,
        rtrim(apply_to_invoice, ' ') AS parent,
        trx_no,
        round(coalesce(invoice_and_vat_local_amt, 0), 2) AS amount
    FROM finance_docs WHERE doc_kind = 'credit_invoice' AND node <> ''
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY trx_no DESC) = 1
),
reached (node, root, hops, amount) AS (
    SELECT node, node, 0, amount FROM invoices i ANTI JOIN invoices p ON i.parent = p.node
    UNION ALL
    SELECT i.node, root, hops + 1, i.amount FROM reached JOIN invoices i ON i.parent = reached.node
)
SELECT
    node AS invoice_no,
    trx_no,
    root AS root_invoice_no,
    hops,
    (sum(reached.amount) OVER (PARTITION BY root))::DECIMAL(38, 2) AS chain_amt
FROM invoices LEFT JOIN reached USING (node)
