WITH RECURSIVE kept AS (
    SELECT page_id, query_id, request_token, nullif(doc ->> 'NextToken', '') AS next_token,
           json_array_length(doc, '$.Rows')::INT AS row_count
    FROM readable_pages
    QUALIFY page_id = min(page_id) OVER (PARTITION BY query_id, request_token)
), chain AS (
    SELECT *, [page_id] AS visited, 0::BIGINT AS rows_before FROM kept WHERE request_token IS NULL
    UNION ALL
    SELECT k.*, list_append(c.visited, k.page_id), c.rows_before + c.row_count
    FROM chain c JOIN kept k ON k.query_id = c.query_id AND k.request_token = c.next_token
    WHERE NOT list_contains(c.visited, k.page_id)
)
SELECT page_id, k.query_id, k.row_count, len(visited)::INT AS page_no, rows_before,
       k.query_id IN (SELECT query_id FROM chain WHERE next_token IS NULL) AS complete
FROM kept k LEFT JOIN chain USING (page_id)
