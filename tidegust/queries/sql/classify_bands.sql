SELECT measure, series_id, time, value, units,
       CASE WHEN value < low_threshold THEN 'low'
            WHEN value > high_threshold THEN 'high' ELSE 'normal' END AS band,
       value NOT BETWEEN domain_low AND domain_high AS out_of_domain
FROM readings JOIN measure_catalog USING (measure)
