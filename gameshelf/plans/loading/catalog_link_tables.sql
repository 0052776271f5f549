WITH firsts AS (
    SELECT * FROM snapshot_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at, snapshot_id, pos) = 1
), lists AS (
    SELECT id, 'platform' AS kind, [p.platform.name FOR p IN parent_platforms] AS labels FROM firsts
    UNION ALL
    SELECT id, 'genre', [g.name FOR g IN genres] FROM firsts
)
SELECT id, kind, label, dense_rank() OVER (PARTITION BY kind ORDER BY label) AS label_id,
    (min(place) - 1)::INT AS list_pos
FROM lists, unnest(labels) WITH ORDINALITY AS l(label, place)
WHERE label != ''
GROUP BY id, kind, label
