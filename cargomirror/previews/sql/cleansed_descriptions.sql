SELECT job_no, line_item_no, description, CASE WHEN rtrim(description, ' ') <> '' THEN description END AS cleansed
FROM job_cost_lines
