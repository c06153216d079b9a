SELECT measure, series_id, count(*)::INT AS point_count, min(bin_start) AS first_time,
       max(bin_start) AS last_time,
       list({'time': bin_start, 'value': min_micro / 1e6} ORDER BY hour_no) AS points
FROM hours
WHERE span = 365
GROUP BY measure, series_id
