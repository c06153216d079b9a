WITH seen AS (
    SELECT *, unnest([true, false]) AS prompt_only FROM readings WHERE measure IN ('wind', 'rain')
), bins AS (
    SELECT prompt_only, measure, series_id, day_no, hour_no, min(micro) AS low,
           sign(sum(micro)) * ((abs(sum(micro)) + count(*) * 5000) // (count(*) * 10000)) AS cents
    FROM seen
    WHERE (NOT prompt_only OR epoch_us(ingested_at) - us <= 3600000000)
      AND (SELECT as_of_us FROM clock) - us
          BETWEEN 0 AND if(measure = 'wind', 30, 365) * 86400000000
    GROUP BY ALL
), steps AS (
    SELECT *, lag(cents) OVER series AS previous_cents, low - lag(low) OVER series AS rise,
           hour_no - lag(hour_no) OVER series AS gap
    FROM bins WINDOW series AS (PARTITION BY prompt_only, measure, series_id ORDER BY hour_no)
), qualifying AS (
    SELECT *, hour_no - lag(hour_no) OVER (PARTITION BY prompt_only, series_id ORDER BY hour_no)
              AS duration
    FROM steps WHERE measure = 'wind' AND cents > 2000 AND previous_cents > 2000
), points AS (
    SELECT prompt_only, measure, NULL AS series_id, day_no, avg(cents) / 100 AS y,
           coalesce((sum(duration) // 24)::VARCHAR, 'NaN') AS parm
    FROM qualifying GROUP BY prompt_only, measure, day_no
    UNION ALL
    SELECT prompt_only, measure, series_id, day_no, sum(rise / 1e6 / gap) * 0.01, '1'
    FROM steps WHERE measure = 'rain' AND rise > 15000000 * gap
    GROUP BY prompt_only, measure, series_id, day_no
)
SELECT measure, series_id, make_timestamptz(day_no * 86400000000) AS time,
       max(y) FILTER (prompt_only) AS prompt_value, max(y) FILTER (NOT prompt_only) AS final_value,
       max(parm) FILTER (prompt_only) AS prompt_parm1,
       max(parm) FILTER (NOT prompt_only) AS final_parm1,
       CASE WHEN prompt_value IS NULL THEN 'added'
            WHEN final_value IS NULL THEN 'removed'
            WHEN abs(prompt_value - final_value) > 1e-6 OR prompt_parm1 <> final_parm1
                THEN 'changed'
            ELSE 'same' END AS status
FROM points
GROUP BY measure, series_id, day_no
