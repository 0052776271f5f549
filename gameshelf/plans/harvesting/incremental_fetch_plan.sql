-- uses: listed_entries
SELECT game_id, count(*) AS sightings,
    last(run_id ORDER BY started_at, run_id) AS last_run_id,
    last(base_url ORDER BY started_at, run_id) || 'games/' || game_id AS url
FROM listed_entries
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT id FROM games)
GROUP BY game_id
