SELECT measure, series_id, time, value, units, time < TIMESTAMPTZ '2024-01-30 00:00:00+00' AS silent
FROM readings JOIN measure_catalog USING (measure)
WHERE us <= (SELECT as_of_us FROM clock)
QUALIFY row_number() OVER (
    PARTITION BY measure, series_id ORDER BY time DESC, ingested_at DESC, value DESC) = 1
