WITH seen AS (
    SELECT *, (SELECT as_of_us FROM clock) - unnest(range(5)) * 7 * 86400000000 AS run_us
    FROM readings WHERE measure IN ('wind', 'rain')
), bins AS (
    SELECT run_us, measure, series_id, day_no, hour_no, min(micro) AS low,
           sign(sum(micro)) * ((abs(sum(micro)) + count(*) * 5000) // (count(*) * 10000)) AS cents
    FROM seen
    WHERE epoch_us(ingested_at) <= run_us
      AND run_us - us BETWEEN 0 AND if(measure = 'wind', 30, 365) * 86400000000
    GROUP BY ALL
), steps AS (
    SELECT *, lag(cents) OVER series AS previous_cents, low - lag(low) OVER series AS rise,
           hour_no - lag(hour_no) OVER series AS gap
    FROM bins WINDOW series AS (PARTITION BY run_us, measure, series_id ORDER BY hour_no)
), qualifying AS (
    SELECT *, hour_no - lag(hour_no) OVER (PARTITION BY run_us, series_id ORDER BY hour_no)
              AS duration
    FROM steps WHERE measure = 'wind' AND cents > 2000 AND previous_cents > 2000
), points AS (
    SELECT run_us, 'threshold' AS event_type, measure, NULL AS series_id, day_no,
           avg(cents) / 100 AS y, coalesce((sum(duration) // 24)::VARCHAR, 'NaN') AS parm
    FROM qualifying GROUP BY run_us, measure, day_no
    UNION ALL
    SELECT run_us, 'rateofchange', measure, series_id, day_no, sum(rise / 1e6 / gap) * 0.01, '1'
    FROM steps WHERE measure = 'rain' AND rise > 15000000 * gap
    GROUP BY run_us, measure, series_id, day_no
)
SELECT event_type, 'high' AS event_classification, measure, series_id,
       make_timestamptz(day_no * 86400000000) AS time, measure AS measure_name, y AS value,
       parm AS event_parm1, '0' AS event_parm2, run_us // 1000 AS version,
       DATE '1970-01-01' + day_no AS event_date
FROM points
QUALIFY run_us = max(run_us) OVER (PARTITION BY measure, series_id, day_no)
