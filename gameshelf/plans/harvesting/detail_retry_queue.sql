-- uses: read_details
SELECT request_id, count(*) AS attempts, count(DISTINCT run_id) AS runs,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    last(run_id ORDER BY fetched_at, response_id) AS last_run_id,
    last(status ORDER BY fetched_at, response_id) AS last_status
FROM read_details
GROUP BY request_id
HAVING count(doc) = 0
