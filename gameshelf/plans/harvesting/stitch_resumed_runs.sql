-- uses: listed_entries
SELECT base_url,
    row_number() OVER (PARTITION BY base_url ORDER BY started_at, run_id, page, pos) AS ingest_seq,
    run_id, page, pos, game_id,
    game_id IS NOT NULL AND row_number() OVER (
        PARTITION BY base_url, game_id ORDER BY started_at, run_id, page, pos) > 1 AS is_repeat
FROM listed_entries
