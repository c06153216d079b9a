WITH kept AS (
    SELECT * FROM current_events
    WHERE NOT (
        version < (SELECT as_of_us // 1000 FROM clock)
        AND time <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND event_classification = 'high'
        AND (event_type = 'threshold' AND measure = 'wind'
                 AND time > TIMESTAMPTZ '2024-01-01 00:00:00+00'
             OR event_type = 'rateofchange' AND measure = 'rain'
                 AND time > TIMESTAMPTZ '2023-01-31 00:00:00+00'))
)
SELECT * FROM kept
UNION ALL
SELECT * FROM timed_events t
WHERE NOT EXISTS (
    FROM kept k
    WHERE (k.event_type, k.event_classification, k.measure, k.time)
          = (t.event_type, t.event_classification, t.measure, t.time)
      AND k.series_id IS NOT DISTINCT FROM t.series_id)
