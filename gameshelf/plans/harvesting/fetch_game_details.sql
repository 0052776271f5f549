-- uses: looked_up_entries
SELECT run_id, game_id AS request_id, count(*) AS occurrences,
    base_url || 'games/' || game_id AS url, status, body
FROM looked_up_entries
WHERE game_id IS NOT NULL
GROUP BY ALL
