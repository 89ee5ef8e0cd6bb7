SELECT job_no, line_item_no, item_code, cost_amt, row_number() OVER (
    ORDER BY job_no NULLS FIRST, line_item_no NULLS FIRST, item_code NULLS FIRST, cost_amt NULLS FIRST
) AS id
FROM job_cost_lines
