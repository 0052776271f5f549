-- uses: described_games
SELECT platform, genre,
    row_number() OVER (
        PARTITION BY platform, genre ORDER BY rating DESC, metacritic DESC NULLS LAST, id
    )::INT AS place,
    id, name, rating, metacritic
FROM described_games, unnest(platform_names) AS p(platform), unnest(genre_names) AS g(genre)
WHERE usable_rating IS NOT NULL
QUALIFY place <= 10
