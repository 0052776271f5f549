-- uses: narrow_records as json_records, typed_records
SELECT run_id, page, pos, id, slug, name, released, background_image, rating, metacritic,
    playtime, parent_platforms, genres, description
FROM typed_records
