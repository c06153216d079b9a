SELECT * FROM line_fields
