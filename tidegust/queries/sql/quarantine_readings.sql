SELECT table_name, series_id, time, measure_name, raw_text, ingested_at,
       CASE WHEN known IS NULL THEN 'unknown_measure'
            WHEN number IS NOT NULL THEN 'not_finite'
            WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'missing_value'
            ELSE 'malformed_value' END AS reason
FROM sensor_rows
LEFT JOIN (SELECT DISTINCT table_name, measure_name, true AS known FROM measure_catalog)
    USING (table_name, measure_name)
WHERE known IS NULL OR number IS NULL OR NOT isfinite(number)
