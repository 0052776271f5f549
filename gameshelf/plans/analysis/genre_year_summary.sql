-- uses: described_games
WITH per_genre AS (
    SELECT *, unnest(if(genre_names = [], [NULL], genre_names)) AS genre FROM described_games
), members AS (
    SELECT 'genre_year' AS grain, genre, release_year, id FROM per_genre
    UNION ALL SELECT 'genre', genre, NULL, id FROM per_genre
    UNION ALL SELECT 'year', NULL, release_year, id FROM described_games
    UNION ALL SELECT 'all', NULL, NULL, id FROM described_games
)
SELECT grain, genre, m.release_year, count(*) AS games, avg(usable_rating) AS avg_rating,
    avg(usable_metacritic) AS avg_metacritic, avg(usable_playtime) AS avg_playtime
FROM members AS m JOIN described_games USING (id)
GROUP BY ALL
