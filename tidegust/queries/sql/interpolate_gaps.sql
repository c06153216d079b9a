SELECT measure, series_id, bin_start, avg_value AS value, false AS interpolated
FROM hours WHERE span = 0
UNION ALL
SELECT measure, series_id, make_timestamptz((hour_no - gap + step) * 3600000000),
       (previous_cents + (cents - previous_cents) * step / gap) / 100, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM hours WHERE span = 0 AND gap <= 7)
