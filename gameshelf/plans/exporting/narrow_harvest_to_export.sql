-- uses: narrow_records as json_records, typed_records as nested_records, flat_records as incoming
-- uses: games as stored, loaded_catalog
SELECT row_number() OVER (ORDER BY id) AS row_no,
    id, slug, name, datereleased, yearreleased, background_image, rating, metacritic,
    playtime, platforms, genres, description
FROM loaded_catalog
WHERE contains(
    translate(platforms, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'playstation')
