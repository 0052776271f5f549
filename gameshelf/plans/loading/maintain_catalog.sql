-- nests: load_catalog, newest_records, offered_descriptions, read_details
WITH refreshed AS (
    SELECT * FROM load_catalog WHERE id NOT IN (SELECT id FROM newest_records)
    UNION ALL
    SELECT id, slug, name, datereleased, yearreleased, background_image, rating, metacritic,
        playtime, platforms, genres, description
    FROM newest_records
), last_words AS (
    SELECT request_id, arg_max(status, (fetched_at, response_id)) AS status
    FROM read_details
    WHERE status = 404 OR doc IS NOT NULL
    GROUP BY request_id
)
SELECT g.* REPLACE (if(
        coalesce(g.description, '')
            IN ('', 'No description available', 'Failed to retrieve description'),
        coalesce(o.description, g.description), g.description) AS description),
    coalesce(w.status = 404, false) AS archived
FROM refreshed AS g
    LEFT JOIN offered_descriptions AS o ON o.request_id = g.id
    LEFT JOIN last_words AS w ON w.request_id = g.id
