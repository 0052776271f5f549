-- nests: fetch_game_details, read_details
WITH latest AS (
    SELECT run_id, request_id, arg_max(doc IS NOT NULL, (fetched_at, response_id)) AS succeeded
    FROM read_details
    GROUP BY ALL
), led AS (
    SELECT run_id, request_id, status, body,
        first({'run_id': run_id, 'status': status, 'body': body, 'succeeded': succeeded}) OVER (
            PARTITION BY request_id, floor(epoch_us(started_at) / 86400e6)
            ORDER BY started_at, run_id
        ) AS leader
    FROM fetch_game_details
        JOIN harvest_runs USING (run_id)
        LEFT JOIN latest USING (run_id, request_id)
)
SELECT run_id, request_id,
    coalesce(leader.succeeded, false) AND leader.run_id != run_id AS shared,
    if(shared, leader.status, status) AS status,
    if(shared, leader.body, body) AS body
FROM led
