WITH searched AS (
    SELECT id, name, platforms, genres, term,
        translate(concat_ws(chr(10), name, description),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        len(string_split(text, term)) - 1 AS mentions
    FROM games, unnest(['dragon', 'guild']) AS t(term)
)
SELECT row_number() OVER (ORDER BY sum(mentions) DESC, id) AS row_no,
    id, name, platforms, genres, sum(mentions)::BIGINT AS hits
FROM searched
GROUP BY id, name, platforms, genres
HAVING min(mentions) > 0
