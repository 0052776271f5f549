-- The games with their name lists split, and their usable measures.
SELECT *,
    coalesce(list_distinct([n FOR n IN string_split(genres, ', ') IF n != '']), []) AS genre_names,
    coalesce(list_distinct([n FOR n IN string_split(platforms, ', ') IF n != '']), [])
        AS platform_names,
    if(regexp_full_match(yearreleased, '[0-9]{4}'), try_cast(yearreleased AS INT), NULL)
        AS release_year,
    if(rating > 0 AND rating <= 5, rating, NULL) AS usable_rating,
    if(metacritic BETWEEN 0 AND 100, metacritic, NULL) AS usable_metacritic,
    if(playtime > 0, playtime, NULL) AS usable_playtime,
    coalesce(description, '') IN ('', 'No description available', 'Failed to retrieve description')
        AS lacks_description
FROM games
