WITH bins AS (
    SELECT rule_id, detector, level::DECIMAL(30, 6) AS level, seconds[1] AS width, series_id,
           us // (seconds[1] * 1000000) AS bin_no, min(micro) AS low,
           sign(sum(micro)) * ((abs(sum(micro)) + count(*) * 5000) // (count(*) * 10000)) AS cents
    FROM checked_rules JOIN readings USING (measure)
    WHERE status = 'ok' AND (SELECT as_of_us FROM clock) - us BETWEEN 0 AND seconds[2] * 1000000
    GROUP BY ALL
), steps AS (
    SELECT *, lag(cents) OVER series AS previous_cents, low - lag(low) OVER series AS rise,
           bin_no - lag(bin_no) OVER series AS gap
    FROM bins WINDOW series AS (PARTITION BY rule_id, series_id ORDER BY bin_no)
), qualifying AS (
    SELECT *, width * (bin_no - lag(bin_no) OVER (PARTITION BY rule_id, series_id ORDER BY bin_no))
              AS duration
    FROM steps WHERE detector = 'sustained' AND cents > level * 100 AND previous_cents > level * 100
), points AS (
    SELECT rule_id, NULL AS series_id, bin_no * width // 86400 AS day_no, avg(cents) / 100 AS y,
           coalesce((sum(duration) // 86400)::VARCHAR, 'NaN') AS parm
    FROM qualifying GROUP BY rule_id, day_no
    UNION ALL
    SELECT rule_id, series_id, bin_no * width // 86400, sum(rise / 1e6 / gap) * 0.01, '1'
    FROM steps WHERE detector = 'rate' AND rise > level * 1000000 * gap GROUP BY 1, 2, 3
)
SELECT rule_id, event_type, event_classification, measure, series_id,
       make_timestamptz(day_no * 86400000000) AS time, measure_name, y AS value,
       parm AS event_parm1, '0' AS event_parm2, (SELECT as_of_us // 1000 FROM clock) AS version
FROM points JOIN detection_rules USING (rule_id) JOIN measure_catalog USING (measure)
