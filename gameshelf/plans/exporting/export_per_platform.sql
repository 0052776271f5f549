WITH listed AS (
    SELECT DISTINCT id, unnest(string_split(
        translate(platforms, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ', '
    )) AS platform
    FROM games
)
SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY id) AS row_no, games.*
FROM listed JOIN games USING (id)
WHERE platform != ''
