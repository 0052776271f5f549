-- uses: newest_records
SELECT id, snapshot_id, pos,
    concat_ws(',',
        if(g.slug IS DISTINCT FROM n.slug, 'slug', NULL),
        if(g.name IS DISTINCT FROM n.name, 'name', NULL),
        if(g.datereleased IS DISTINCT FROM n.datereleased, 'datereleased', NULL),
        if(g.background_image IS DISTINCT FROM n.background_image, 'background_image', NULL),
        if(g.rating IS DISTINCT FROM n.rating, 'rating', NULL),
        if(g.metacritic IS DISTINCT FROM n.metacritic, 'metacritic', NULL),
        if(g.playtime IS DISTINCT FROM n.playtime, 'playtime', NULL),
        if(g.platforms IS DISTINCT FROM n.platforms, 'platforms', NULL),
        if(g.genres IS DISTINCT FROM n.genres, 'genres', NULL)
    ) AS changed_fields,
    g.rating AS stored_rating, n.rating AS new_rating
FROM games AS g JOIN newest_records AS n USING (id)
WHERE changed_fields != ''
