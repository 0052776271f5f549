-- uses: snapshot_records as nested_records, flat_records
SELECT * FROM games
UNION ALL
SELECT id, slug, name, datereleased, yearreleased, background_image, rating, metacritic,
    playtime, platforms, genres, description
FROM flat_records
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM games)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at, snapshot_id, pos) = 1
