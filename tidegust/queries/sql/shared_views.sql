-- Views that the statements in this folder share. Values are held as whole millionths and times
-- as whole hours or days since the epoch, so that all arithmetic is exact and free of time zones.
WITH clock AS (
    SELECT epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') AS as_of_us
),
sensor_rows AS (
    SELECT 'weather_data' AS table_name, source AS series_id, time, measure_name, ingested_at,
           value_varchar AS raw_text,
           CASE WHEN regexp_full_match(trim(value_varchar, ' '),
                                       '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN coalesce(try_cast(value_varchar AS DOUBLE), 'inf'::DOUBLE) END AS number
    FROM weather_data
    UNION ALL
    SELECT 'temp_logger', sensorid, time, measure_name, ingested_at, NULL, value_double
    FROM temp_logger
    UNION ALL
    SELECT 'water_quality', sensorid, time, measure_name, ingested_at, NULL, value_double
    FROM water_quality
),
readings AS (
    SELECT measure, series_id, time, ingested_at,
           (try_cast(number::VARCHAR AS DECIMAL(18, 6))::DECIMAL(30, 6) * 1000000)::BIGINT AS micro,
           micro / 1e6 AS value,
           epoch_us(time) AS us,
           floor(us / 3600e6)::BIGINT AS hour_no,
           floor(us / 86400e6)::INT AS day_no
    FROM sensor_rows JOIN measure_catalog USING (table_name, measure_name)
    WHERE isfinite(number)
),
-- Observed hours within the last 30 days, the last 365 days and all time (0), with their steps.
hours AS (
    SELECT *,
           cents / 100 AS avg_value,
           floor(hour_no / 24)::INT AS day_no,
           make_timestamptz(hour_no * 3600000000) AS bin_start,
           hour_no - lag(hour_no) OVER series AS gap,
           lag(cents) OVER series AS previous_cents,
           min_micro - lag(min_micro) OVER series AS rise,
           rise / 1e6 / gap AS rate
    FROM (
        SELECT span, measure, series_id, hour_no, count(*) AS n, min(micro) AS min_micro,
               max(micro) AS max_micro,
               (sign(sum(micro)) * ((abs(sum(micro)) + n * 5000) // (n * 10000)))::BIGINT AS cents
        FROM (SELECT *, unnest([30, 365, 0]) AS span FROM readings)
        WHERE span = 0 OR (SELECT as_of_us FROM clock) - us BETWEEN 0 AND span * 86400000000
        GROUP BY span, measure, series_id, hour_no
    )
    WINDOW series AS (PARTITION BY span, measure, series_id ORDER BY hour_no)
),
windy_hours AS (
    SELECT *, 3600 * (hour_no - lag(hour_no) OVER (PARTITION BY span, series_id ORDER BY hour_no))
              AS duration
    FROM hours
    WHERE measure = 'wind' AND cents > 2000 AND previous_cents > 2000
),
burst_hours AS (
    SELECT * FROM hours WHERE span = 365 AND measure = 'rain' AND rise > 15000000 * gap
),
wind_days AS (
    SELECT day_no * 86400000::BIGINT AS x, avg(cents) / 100 AS y,
           sum(duration)::BIGINT AS duration_seconds,
           coalesce((duration_seconds // 86400)::VARCHAR, 'NaN') AS event_parm1, '0' AS event_parm2
    FROM windy_hours WHERE span = 30 GROUP BY day_no
),
rain_days AS (
    SELECT series_id, day_no * 86400000::BIGINT AS x, sum(rate) * 0.01 AS y,
           '1' AS event_parm1, '0' AS event_parm2
    FROM burst_hours GROUP BY series_id, day_no
),
timed_events AS (
    SELECT event_type, 'high' AS event_classification, measure, series_id,
           make_timestamptz(x * 1000) AS time, measure AS measure_name, y AS value,
           event_parm1, event_parm2, (SELECT as_of_us // 1000 FROM clock) AS version
    FROM (SELECT 'threshold' AS event_type, 'wind' AS measure, * FROM wind_days
          UNION ALL BY NAME
          SELECT 'rateofchange' AS event_type, 'rain' AS measure, * FROM rain_days)
),
checked_rules AS (
    SELECT *, coalesce(fault, CASE WHEN rule_id = min(rule_id) OVER (
                  PARTITION BY fault, event_type, event_classification, measure)
              THEN 'ok' ELSE 'duplicate_key' END) AS status
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(d, '[0-9]{1,5}[smhd]')
                     THEN nullif(d[:-2]::BIGINT, 0) * [1, 60, 3600, 86400][strpos('smhd', d[-1])]
                END FOR d IN [bin_width, lookback]] AS seconds,
               CASE WHEN regexp_full_match(trim(threshold, ' '),
                                           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN try_cast(threshold AS DOUBLE) END AS level,
               CASE WHEN coalesce(detector, '') NOT IN ('sustained', 'rate') THEN 'unknown_detector'
                    WHEN measure IS NULL OR measure NOT IN (SELECT measure FROM measure_catalog)
                        THEN 'unknown_measure'
                    WHEN seconds[1] IS NULL THEN 'bad_bin_width'
                    WHEN seconds[2] IS NULL THEN 'bad_lookback'
                    WHEN level IS NULL OR NOT isfinite(level) THEN 'bad_threshold'
                    WHEN coalesce(event_type, '') = '' OR coalesce(event_classification, '') = ''
                        THEN 'missing_label' END AS fault
        FROM detection_rules
    )
),
current_events AS (
    SELECT * FROM stored_events
    QUALIFY row_number() OVER (
        PARTITION BY event_type, event_classification, measure, series_id, time
        ORDER BY version DESC) = 1
),
checked_points AS (
    SELECT p.*, c.measure_name,
           CASE WHEN trim(y, ' ') = '' THEN 0 ELSE try_cast(regexp_extract(trim(y, ' '),
               '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS value,
           CASE WHEN '' IN (coalesce(event_type, ''), coalesce(event_classification, ''),
                            coalesce(event_parm1, ''), coalesce(event_parm2, ''))
                    THEN 'missing_dimension'
                WHEN c.measure IS NULL THEN 'unknown_measure'
                WHEN x IS NULL OR x < 0 OR x > 253402300799999 THEN 'bad_time'
                WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason
    FROM (SELECT DISTINCT * FROM pending_points) p LEFT JOIN measure_catalog c USING (measure)
),
point_records AS (
    SELECT point_id, write_id, event_type, event_classification, measure, series_id,
           make_timestamptz(x * 1000) AS time, measure_name, value, event_parm1, event_parm2,
           epoch_us(submitted_at) // 1000 AS version
    FROM checked_points WHERE reason IS NULL
),
merged_events AS (
    SELECT * EXCLUDE (point_id, write_id),
           CASE WHEN point_id IS NULL THEN 'kept'
                WHEN bool_or(point_id IS NULL) OVER event THEN 'updated' ELSE 'inserted'
           END AS outcome
    FROM (FROM stored_events UNION ALL BY NAME FROM point_records)
    WINDOW event AS (PARTITION BY event_type, event_classification, measure, series_id, time)
    QUALIFY row_number() OVER (event ORDER BY version DESC, point_id DESC NULLS FIRST) = 1
),
readable_pages AS (
    SELECT * FROM (
        SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS doc
        FROM result_pages
    )
    WHERE json_type(doc, '$.ColumnInfo') = 'ARRAY' AND json_type(doc, '$.Rows') = 'ARRAY'
),
page_cells AS (
    SELECT *, info ->> 'Name' AS column_name,
           CASE WHEN (cell ->> 'NullValue') = 'true' THEN 'null'
                WHEN (info ->> '$.Type.TimeSeriesMeasureValueColumnInfo') IS NOT NULL THEN 'series'
                WHEN (info ->> '$.Type.ArrayColumnInfo') IS NOT NULL THEN 'array'
                WHEN (info ->> '$.Type.RowColumnInfo') IS NOT NULL THEN 'row'
                ELSE 'scalar' END AS cell_kind,
           CASE WHEN cell_kind = 'scalar' THEN cell ->> 'ScalarValue' END AS scalar_text
    FROM (
        SELECT * EXCLUDE (infos), infos[column_no] AS info
        FROM (
            SELECT * EXCLUDE (cells), unnest(cells) AS cell,
                   generate_subscripts(cells, 1)::INT AS column_no
            FROM (
                SELECT page_id, query_id, query_kind, measure,
                       json_extract(doc, '$.ColumnInfo[*]') AS infos,
                       generate_subscripts(json_extract(doc, '$.Rows[*]'), 1)::INT AS row_no,
                       json_extract(unnest(json_extract(doc, '$.Rows[*]')), '$.Data[*]') AS cells
                FROM readable_pages
            )
        )
        WHERE column_no <= len(infos)
    )
),
line_fields AS (
    SELECT line_id, result_id, field_no,
           trim(split_part(field, '=', 1), E' \t\r\n') AS field_name,
           CASE WHEN contains(field, '=') THEN trim(field[strpos(field, '=') + 1:], E' \t\r\n') END
               AS field_value
    FROM (
        SELECT line_id, result_id, unnest(string_split(line, ',')) AS field,
               generate_subscripts(string_split(line, ','), 1)::INT AS field_no
        FROM (SELECT DISTINCT * FROM result_lines)
    )
    WHERE field_name <> ''
    QUALIFY field_no = max(field_no) OVER (PARTITION BY line_id, field_name)
),
line_points AS (
    SELECT line_id, result_id,
           max(try_cast(regexp_extract(field_value, '^[+-]?[0-9]+') AS BIGINT))
               FILTER (field_name = 'x') AS x,
           max(number) FILTER (field_name = 'y' AND isfinite(number)) AS y,
           max(coalesce(try_cast(round(number) AS HUGEINT)::VARCHAR, 'NaN'))
               FILTER (field_name = 'eventParm1') AS event_parm1,
           max('0') FILTER (field_name = 'eventParm1') AS event_parm2
    FROM (SELECT DISTINCT line_id, result_id FROM result_lines)
    LEFT JOIN (
        SELECT *, try_cast(regexp_extract(field_value,
            '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) AS number
        FROM line_fields
    ) USING (line_id, result_id)
    GROUP BY line_id, result_id
)
