SELECT page_id, query_id, row_no, column_no, column_name, cell_kind, scalar_text FROM page_cells
