-- uses: file_records as json_records, typed_records as nested_records, flat_records as incoming
-- uses: games as stored, loaded_catalog
SELECT id, slug, name, datereleased, yearreleased, background_image, rating, metacritic,
    playtime, platforms, genres, description
FROM loaded_catalog
