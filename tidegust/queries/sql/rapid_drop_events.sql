SELECT series_id, day_no * 86400000::BIGINT AS x, count(*) AS hour_count, sum(rate) AS rate_sum,
       min(rate) AS steepest_rate
FROM hours
WHERE span = 365 AND measure = 'salinity' AND rise < -500000000 * gap
GROUP BY series_id, day_no
