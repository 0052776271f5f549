-- uses: newest_records
SELECT *, 'kept' AS action FROM games WHERE id NOT IN (SELECT id FROM newest_records)
UNION ALL
SELECT id, slug, name, datereleased, yearreleased, background_image, rating, metacritic,
    playtime, platforms, genres, description,
    if(id IN (SELECT id FROM games), 'replaced', 'inserted')
FROM newest_records
