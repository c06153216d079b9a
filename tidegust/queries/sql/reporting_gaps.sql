SELECT measure, series_id, time AS gap_start, gap_end, silence // 1000000 AS gap_seconds
FROM (
    SELECT *, lead(time) OVER (PARTITION BY measure, series_id ORDER BY time) AS gap_end,
           coalesce(epoch_us(gap_end), as_of_us) - us AS silence
    FROM (SELECT DISTINCT measure, series_id, time, us, (FROM clock) AS as_of_us FROM readings)
    WHERE us <= as_of_us
)
WHERE silence > 7200000000
