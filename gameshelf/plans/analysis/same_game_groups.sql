WITH RECURSIVE pairs AS (
    SELECT DISTINCT id, slug
    FROM (SELECT id, slug FROM games UNION ALL SELECT id, slug FROM snapshot_records)
    WHERE id IS NOT NULL
), reachable AS (
    SELECT id, id AS other FROM pairs
    UNION
    SELECT r.id, b.id
    FROM reachable AS r
    JOIN pairs AS a ON a.id = r.other
    JOIN pairs AS b ON b.slug = a.slug AND b.slug != ''
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
