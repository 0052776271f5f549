WITH dated AS (
    SELECT id, timezone('UTC', saved_at)::DATE AS saved_on,
        min(saved_on) OVER (PARTITION BY id) AS first_on
    FROM snapshot_records
), days AS (
    SELECT saved_on, count(*) AS records, count(DISTINCT id) AS distinct_games,
        count(DISTINCT id) FILTER (saved_on = first_on AND id NOT IN (SELECT id FROM games))
            AS new_games
    FROM dated
    GROUP BY saved_on
)
SELECT *,
    ((SELECT count(*) FROM games) + sum(new_games) OVER (ORDER BY saved_on))::BIGINT AS known_games
FROM days
