-- uses: read_details
WITH judged AS (
    SELECT run_id, request_id IN (SELECT id FROM games) AS is_stored,
        count(doc) OVER (
            PARTITION BY run_id, request_id ORDER BY fetched_at, response_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS had_arrived
    FROM read_details
)
SELECT run_id, count(*) AS lookups,
    count(*) FILTER (had_arrived) AS after_arrival,
    count(*) FILTER (NOT had_arrived AND is_stored) AS already_stored,
    count(*) FILTER (NOT had_arrived AND NOT is_stored) AS needed
FROM judged
GROUP BY run_id
