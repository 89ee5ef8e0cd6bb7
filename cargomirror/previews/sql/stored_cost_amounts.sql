SELECT job_no, line_item_no, cost_amt, round(coalesce(cost_amt, 0), 2)::DECIMAL(13, 2) AS cleansed
FROM job_cost_lines
