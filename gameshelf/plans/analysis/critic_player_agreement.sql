-- uses: described_games
SELECT genre, count(*) AS games, avg(rating * 20) AS avg_player, avg(metacritic) AS avg_critic,
    avg(abs(rating * 20 - metacritic)) AS avg_distance,
    if(count(DISTINCT rating) > 1 AND count(DISTINCT metacritic) > 1,
        corr(rating * 20, metacritic), NULL) AS correlation
FROM described_games, unnest(genre_names) AS g(genre)
WHERE usable_rating IS NOT NULL AND usable_metacritic IS NOT NULL
GROUP BY genre
