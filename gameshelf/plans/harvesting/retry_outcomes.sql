-- uses: read_details
WITH attempts AS (
    SELECT doc IS NOT NULL AS arrived, lag(doc IS NULL) OVER lookup AS is_retry,
        lag(status) OVER lookup AS failed_status,
        epoch(fetched_at - lag(fetched_at) OVER lookup) AS wait
    FROM read_details
    WINDOW lookup AS (PARTITION BY run_id, request_id ORDER BY fetched_at, response_id)
)
SELECT failed_status, list_max([s FOR s IN [0, 1, 4, 16, 64] IF s <= wait]) AS min_wait,
    count(*) AS retries, count(*) FILTER (arrived) AS succeeded,
    succeeded / retries AS success_rate
FROM attempts
WHERE is_retry
GROUP BY failed_status, min_wait
