-- uses: snapshot_records as nested_records, flat_records
SELECT snapshot_id, pos, row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) AS ingest_seq,
    id, slug, name, datereleased, yearreleased, background_image, rating, metacritic,
    playtime, platforms, genres, description
FROM flat_records
