-- uses: both_harvests as json_records, typed_records
SELECT run_id, page, pos, l.id AS listed_id, d.id AS detail_id,
    concat_ws(',',
        if(l.id IS DISTINCT FROM d.id, 'id', NULL),
        if(l.slug IS DISTINCT FROM d.slug, 'slug', NULL),
        if(l.name IS DISTINCT FROM d.name, 'name', NULL),
        if(l.released IS DISTINCT FROM d.released, 'released', NULL),
        if(l.rating IS DISTINCT FROM d.rating, 'rating', NULL),
        if(l.metacritic IS DISTINCT FROM d.metacritic, 'metacritic', NULL),
        if(l.playtime IS DISTINCT FROM d.playtime, 'playtime', NULL)
    ) AS differing_fields
FROM typed_records AS l JOIN typed_records AS d USING (run_id, page, pos)
WHERE l.side = 'listed' AND d.side = 'detail' AND differing_fields != ''
