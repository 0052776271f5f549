-- uses: flatten_records
SELECT snapshot_id, ingest_seq,
    concat_ws(chr(10),
        '┌' || repeat('─', length(ingest_seq::VARCHAR) + 2) || '┐',
        '│ ' || ingest_seq || ' │',
        '└' || repeat('─', length(ingest_seq::VARCHAR) + 2) || '┘',
        'Game ID: ' || coalesce(id::VARCHAR, 'None'),
        'Slug: ' || coalesce(slug, 'None'),
        'Name: ' || coalesce(name, 'None'),
        'Date Released: ' || coalesce(datereleased, 'None'),
        'Year Released: ' || coalesce(yearreleased, 'None'),
        'Background Image: ' || coalesce(background_image, 'None'),
        'Rating: ' || coalesce(replace(rating::VARCHAR, 'nan', 'NaN'), 'None'),
        'Metacritic: ' || coalesce(metacritic::VARCHAR, 'None'),
        'Playtime: ' || coalesce(playtime::VARCHAR, 'None'),
        'Platforms: ' || platforms,
        'Genres: ' || genres,
        'Description: ' || coalesce(description, 'None')
    ) AS report
FROM flatten_records
