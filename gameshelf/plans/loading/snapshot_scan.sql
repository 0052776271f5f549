-- uses: file_records as json_records, typed_records
SELECT file_id, pos, id, slug, name, released, background_image, rating, metacritic,
    playtime, parent_platforms, genres, description
FROM typed_records
