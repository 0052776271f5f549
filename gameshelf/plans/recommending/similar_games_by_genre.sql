-- uses: described_games
WITH listed AS (
    SELECT id, usable_rating, len(genre_names) AS breadth, unnest(genre_names) AS genre
    FROM described_games
), pairs AS (
    SELECT a.id, b.id AS similar_id, b.usable_rating,
        count(*) / (a.breadth + b.breadth - count(*)) AS similarity
    FROM listed AS a JOIN listed AS b ON a.genre = b.genre AND a.id != b.id
    WHERE b.usable_rating IS NOT NULL
    GROUP BY a.id, b.id, b.usable_rating, a.breadth, b.breadth
)
SELECT id,
    row_number() OVER (
        PARTITION BY id ORDER BY similarity DESC, usable_rating DESC, similar_id)::INT AS place,
    similar_id, similarity
FROM pairs
QUALIFY place <= 5
