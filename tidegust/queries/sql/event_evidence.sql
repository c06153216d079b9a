SELECT event_type, event_classification, e.measure, e.series_id, e.time,
       count(r.us) AS reading_count,
       count(*) FILTER (epoch_us(r.ingested_at) // 1000 > version) AS late_count,
       min(r.value) AS min_value, max(r.value) AS max_value
FROM (SELECT *, floor(epoch(time) / 86400)::INT + unnest([-1, 0, 1]) AS near FROM current_events) e
LEFT JOIN readings r
    ON r.measure = e.measure AND r.day_no = e.near
    AND r.us >= epoch_us(e.time) - 3600000000 AND r.us < epoch_us(e.time) + 86400000000
    AND (e.series_id IS NULL OR e.series_id = r.series_id)
GROUP BY ALL
