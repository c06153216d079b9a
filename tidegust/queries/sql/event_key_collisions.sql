SELECT event_type, event_classification, event_parm1, event_parm2, measure_name, time,
       count(*) AS event_count, count(DISTINCT [series_id]) AS series_count,
       count(DISTINCT measure) AS measure_count, max(version) AS surviving_version,
       last(value ORDER BY version, value) AS surviving_value
FROM current_events
GROUP BY ALL
HAVING count(*) > 1
