-- nests: maintain_catalog
WITH compared AS (
    SELECT
        CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed' ELSE 'changed'
        END AS change,
        concat_ws(', ',
            if(was.slug IS DISTINCT FROM now.slug, 'slug', NULL),
            if(was.name IS DISTINCT FROM now.name, 'name', NULL),
            if(was.datereleased IS DISTINCT FROM now.datereleased, 'datereleased', NULL),
            if(was.yearreleased IS DISTINCT FROM now.yearreleased, 'yearreleased', NULL),
            if(was.background_image IS DISTINCT FROM now.background_image,
                'background_image', NULL),
            if(was.rating IS DISTINCT FROM now.rating, 'rating', NULL),
            if(was.metacritic IS DISTINCT FROM now.metacritic, 'metacritic', NULL),
            if(was.playtime IS DISTINCT FROM now.playtime, 'playtime', NULL),
            if(was.platforms IS DISTINCT FROM now.platforms, 'platforms', NULL),
            if(was.genres IS DISTINCT FROM now.genres, 'genres', NULL),
            if(was.description IS DISTINCT FROM now.description, 'description', NULL)
        ) AS differing,
        coalesce(now.id, was.id) AS id, now.* EXCLUDE (id, archived)
    FROM games AS was
        FULL JOIN (SELECT * FROM maintain_catalog WHERE NOT archived) AS now ON now.id = was.id
)
SELECT change, if(change = 'changed', differing, NULL) AS changed_columns,
    * EXCLUDE (change, differing)
FROM compared
WHERE change != 'changed' OR differing != ''
