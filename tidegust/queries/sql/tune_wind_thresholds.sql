-- Only zero and the ceilings of a series' own levels can be its least threshold; try them all.
WITH days AS (
    SELECT series_id, day_no, max(least(cents, previous_cents)) FILTER (gap IS NOT NULL) AS level
    FROM hours WHERE span = 365 AND measure = 'wind' GROUP BY ALL
), candidates AS (
    SELECT DISTINCT series_id, unnest([0, greatest(0, ceil(level / 100))])::BIGINT AS threshold
    FROM days
)
SELECT c.series_id, count(*) AS observed_days, threshold,
       count(*) FILTER (level > threshold * 100) AS alert_days,
       count(*) FILTER (level > 2000) AS alert_days_at_20
FROM candidates c JOIN days d ON c.series_id IS NOT DISTINCT FROM d.series_id
GROUP BY c.series_id, threshold
HAVING 10 * alert_days <= observed_days
QUALIFY threshold = min(threshold) OVER (PARTITION BY c.series_id)
