SELECT result_id, hint, line_id, x, y, event_parm1, event_parm2,
       count(*) OVER (PARTITION BY result_id, hint) AS point_count
FROM (SELECT *, unnest(['min', 'max']) AS hint FROM line_points)
WHERE x IS NOT NULL AND y IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY result_id, hint ORDER BY if(hint = 'min', y, -y), line_id) = 1
