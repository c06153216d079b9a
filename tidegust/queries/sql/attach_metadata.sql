SELECT event_type, event_classification, measure, series_id, time, epoch_us(time) // 1000 AS x,
       value, version, units, title, low_threshold, high_threshold, domain_low, domain_high
FROM current_events LEFT JOIN measure_catalog USING (measure)
