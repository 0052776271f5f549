WITH paused AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at) AS pause
    FROM (SELECT DISTINCT * FROM detail_responses WHERE status IS DISTINCT FROM 200)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 SECOND) OVER (
        PARTITION BY run_id ORDER BY fetched_at) AS burst
    FROM paused
)
SELECT run_id, min(fetched_at) AS burst_start, max(fetched_at) AS burst_end, count(*) AS failures,
    count(DISTINCT request_id) AS games_hit
FROM numbered
GROUP BY run_id, burst
HAVING failures >= 5
