SELECT job_no, line_item_no, item_code, description, customer_name, cost_acc_code, cost_amt, cost_curr_code,
       cost_vat_code
FROM job_cost_lines
