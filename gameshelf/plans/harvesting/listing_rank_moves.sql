-- uses: listed_entries
WITH ranks AS (
    SELECT base_url, started_at, run_id, game_id,
        min((page - 1)::BIGINT * page_size + pos + 1) AS listing_rank
    FROM listed_entries
    WHERE game_id IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, game_id, listing_rank,
    lag(run_id) OVER by_run AS previous_run_id,
    lag(listing_rank) OVER by_run AS previous_rank,
    lag(listing_rank) OVER by_run - listing_rank AS places_gained
FROM ranks
WINDOW by_run AS (PARTITION BY base_url, game_id ORDER BY started_at, run_id)
