SELECT s.measure, threshold::INT AS threshold, count(hour_no) AS hit_count,
       count(DISTINCT [series_id]) FILTER (hour_no IS NOT NULL) AS series_count,
       count(DISTINCT day_no) AS day_count,
       count(DISTINCT (series_id, day_no)) FILTER (hour_no IS NOT NULL) AS series_day_count
FROM (SELECT measure, unnest(range(5, 51, 5)) AS threshold
      FROM (VALUES ('wind'), ('rain')) m(measure)) s
LEFT JOIN hours h ON h.span = 365 AND h.measure = s.measure AND CASE s.measure
    WHEN 'wind' THEN cents > threshold * 100 AND previous_cents > threshold * 100
    ELSE rise > threshold * 1000000 * gap END
GROUP BY s.measure, threshold
