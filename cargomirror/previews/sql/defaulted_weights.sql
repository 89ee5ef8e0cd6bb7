SELECT doc_kind, awb_no, bl_no, line_item_no, gross_weight, coalesce(gross_weight, 0) AS cleansed FROM cargo_lines
