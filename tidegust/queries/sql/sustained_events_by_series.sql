SELECT series_id, day_no * 86400000::BIGINT AS x, avg(cents) / 100 AS y, max(avg_value) AS peak,
       3600 * count(*) AS duration_seconds
FROM windy_hours
WHERE span = 365 AND gap = 1
GROUP BY series_id, day_no
