WITH answers AS (
    SELECT page_id, row_no, query_kind, measure,
           last(scalar_text ORDER BY column_no) FILTER (column_name IN ('source', 'sensorid'))
               AS series_id,
           last(number ORDER BY column_no) FILTER (column_name = 'x') AS x,
           last(number ORDER BY column_no) FILTER (column_name = 'y') AS y,
           last(lead_number ORDER BY column_no) FILTER (column_name = 'eventParm1') AS parm
    FROM (
        SELECT *, regexp_extract(trim(scalar_text, ' '),
                                 '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS prefix,
               try_cast(prefix AS DOUBLE) AS lead_number,
               if(prefix = trim(scalar_text, ' '), lead_number, NULL) AS number
        FROM page_cells
    )
    WHERE page_id IN (
        SELECT min(page_id) FROM readable_pages JOIN measure_catalog USING (measure)
        WHERE query_kind IN ('threshold', 'rateofchange') GROUP BY query_id, request_token)
    GROUP BY page_id, row_no, query_kind, measure
)
SELECT page_id, row_no, query_kind AS event_type, 'high' AS event_classification, measure,
       series_id, make_timestamptz(x::BIGINT * 1000) AS time, measure_name, y AS value,
       coalesce(round(parm)::HUGEINT::VARCHAR, 'NaN') AS event_parm1, '0' AS event_parm2
FROM answers JOIN measure_catalog USING (measure)
WHERE x BETWEEN 0 AND 253402300799999 AND x = floor(x) AND isfinite(y)
