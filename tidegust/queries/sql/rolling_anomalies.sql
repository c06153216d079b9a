SELECT measure, series_id, bin_start, avg_value, k AS baseline_count,
       total / k / 100 AS baseline_mean,
       sqrt((k * squares - total * total) / (k * (k - 1))) / 100 AS baseline_stddev,
       (avg_value - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT *, count(*) OVER baseline AS k, sum(cents) OVER baseline AS total,
           sum(cents::HUGEINT * cents) OVER baseline AS squares
    FROM hours WHERE span = 0 AND measure <> 'rain'
    WINDOW baseline AS (PARTITION BY measure, series_id ORDER BY hour_no
                        RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
WHERE k >= 12 AND k * squares > total * total
  AND (k * cents - total) * (k * cents - total) * (k - 1) > 9 * k * (k * squares - total * total)
