-- uses: described_games
WITH listed AS (
    SELECT id, genre, count(*) OVER (PARTITION BY genre) AS total
    FROM described_games, unnest(genre_names) AS g(genre)
)
SELECT a.genre, b.genre AS other_genre, count(*) AS games, count(*) / a.total AS confidence,
    confidence / (b.total / (SELECT count(DISTINCT id) FROM listed)) AS lift
FROM listed AS a JOIN listed AS b ON a.id = b.id AND a.genre != b.genre
GROUP BY a.genre, b.genre, a.total, b.total
