WITH pairs AS (
    SELECT series_id, min(value) FILTER (measure = 'ec') AS x,
           min(value) FILTER (measure = 'salinity') AS y
    FROM readings WHERE value BETWEEN 500 AND 20000
    GROUP BY series_id, time HAVING x IS NOT NULL AND y IS NOT NULL
), fitted AS (
    SELECT *, regr_slope(y, x) OVER series AS a, regr_intercept(y, x) OVER series AS b
    FROM pairs WINDOW series AS (PARTITION BY series_id)
)
SELECT series_id, count(*) AS pair_count, any_value(a) AS slope, any_value(b) AS intercept,
       sqrt(avg((y - a * x - b) ** 2)) AS rmse, regr_r2(y, x) AS r_squared
FROM fitted
GROUP BY series_id
HAVING count(*) >= 20 AND min(x) < max(x) AND min(y) < max(y)
