SELECT * FROM line_points
