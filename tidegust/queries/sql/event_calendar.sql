SELECT event_type, event_classification, measure, period, count(*) AS event_count,
       count(DISTINCT utc::DATE) AS day_count, count(DISTINCT series_id) AS series_count,
       avg(value) AS avg_value, max(value) AS max_value
FROM (
    SELECT *, make_timestamp(epoch_us(time)) AS utc,
           unnest([strftime(utc, '%Y-%m'), strftime(utc, '%Y'), 'all']) AS period
    FROM current_events WHERE isfinite(value)
)
GROUP BY ALL
