SELECT id, snapshot_id, pos, saved_at, slug, name, rating,
    count(*) OVER (PARTITION BY id) - 1 AS later_records
FROM snapshot_records
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM games)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at, snapshot_id, pos) = 1
