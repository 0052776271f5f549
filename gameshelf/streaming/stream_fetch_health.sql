WITH landed AS (
    SELECT 'page' AS stage, response_id, fetched_at, status FROM page_responses
    UNION
    SELECT 'detail', response_id, fetched_at, status FROM detail_responses
)
SELECT stage, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    count(*) AS responses,
    count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (status IS NULL) AS unanswered,
    responses - succeeded - throttled - server_errors - unanswered AS other_failures,
    (responses - succeeded) / responses AS failure_rate
FROM landed
GROUP BY stage, hour_start
