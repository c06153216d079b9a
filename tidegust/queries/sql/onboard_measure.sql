WITH gust_hours AS (
    SELECT series_id, hour_no, count(*) AS n,
           (sign(sum(micro)) * ((abs(sum(micro)) + n * 5000) // (n * 10000)))::BIGINT AS cents
    FROM (
        SELECT series_id, floor(epoch_us(time) / 3600e6)::BIGINT AS hour_no,
               (try_cast(number::VARCHAR AS DECIMAL(18, 6))::DECIMAL(30, 6) * 1000000)::BIGINT
                   AS micro
        FROM sensor_rows
        WHERE table_name = 'weather_data' AND measure_name = 'gust' AND isfinite(number)
          AND (SELECT as_of_us FROM clock) - epoch_us(time) BETWEEN 0 AND 365 * 86400000000
    )
    GROUP BY series_id, hour_no
),
gusty_hours AS (
    SELECT *, 3600 * (hour_no - lag(hour_no) OVER (PARTITION BY series_id ORDER BY hour_no))
              AS duration
    FROM (
        SELECT * FROM gust_hours
        QUALIFY cents > 2000 AND lag(cents) OVER (PARTITION BY series_id ORDER BY hour_no) > 2000
    )
),
gusty_days AS (
    SELECT floor(hour_no / 24)::BIGINT AS day_no, avg(cents) / 100 AS y,
           sum(duration)::BIGINT AS duration_seconds
    FROM gusty_hours GROUP BY 1
)
SELECT 'threshold' AS event_type, 'high' AS event_classification, 'gust' AS measure,
       NULL::VARCHAR AS series_id, make_timestamptz(day_no * 86400000000) AS time,
       'gust' AS measure_name, y AS value,
       coalesce((duration_seconds // 86400)::VARCHAR, 'NaN') AS event_parm1, '0' AS event_parm2,
       (SELECT as_of_us // 1000 FROM clock) AS version, 'mph' AS units, 'Wind gust' AS title,
       row_number() OVER (ORDER BY round(y, 6), day_no) = 1 AS is_lowest,
       row_number() OVER (ORDER BY round(y, 6) DESC, day_no) = 1 AS is_highest
FROM gusty_days
