SELECT event_type, event_classification, measure,
       date_trunc('month', make_timestamp(epoch_us(time)))::DATE AS month_start,
       row_number() OVER (PARTITION BY event_type, event_classification, measure, month_start
                          ORDER BY value DESC, time, series_id NULLS FIRST)::INT AS rank_no,
       series_id, time, value
FROM current_events
WHERE isfinite(value)
QUALIFY rank_no <= 10
