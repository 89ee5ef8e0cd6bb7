SELECT bl_no, line_item_no, container_no FROM cargo_lines WHERE doc_kind = 'sea_export' AND rtrim(bl_no, ' ') <> ''
