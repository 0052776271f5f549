SELECT run_id, request_id, response_id, status, fetched_at,
    timezone('UTC', fetched_at)::DATE AS fetched_on, body,
    count(DISTINCT response_id) OVER lookup AS attempts, count(*) OVER lookup AS landed_rows
FROM detail_responses
WINDOW lookup AS (PARTITION BY run_id, request_id)
QUALIFY row_number() OVER (lookup ORDER BY fetched_at DESC, response_id DESC) = 1
