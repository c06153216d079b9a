WITH changes AS (
    SELECT *, (value, event_parm1, event_parm2)
        IS DISTINCT FROM lag((value, event_parm1, event_parm2))
        OVER (PARTITION BY event_type, event_classification, measure, series_id, time
              ORDER BY version) AS changed
    FROM (SELECT DISTINCT * FROM stored_events)
), revisions AS (
    SELECT event_type, event_classification, measure, series_id, time, revision_no, value,
           event_parm1, event_parm2, min(version) AS from_version, count(*) AS write_count
    FROM (
        SELECT *, (count(*) FILTER (changed) OVER (
            PARTITION BY event_type, event_classification, measure, series_id, time
            ORDER BY version))::INT AS revision_no
        FROM changes
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (write_count),
       lead(from_version) OVER (
           PARTITION BY event_type, event_classification, measure, series_id, time
           ORDER BY revision_no) AS to_version,
       write_count
FROM revisions
