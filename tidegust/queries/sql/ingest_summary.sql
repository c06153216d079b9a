SELECT write_id, count(*) AS processed, count(*) - count(reason) AS ingested,
       count(reason) AS rejected, (ingested + 99) // 100 AS batches
FROM checked_points
GROUP BY write_id
