SELECT point_id, write_id, measure, x, y, reason FROM checked_points WHERE reason IS NOT NULL
