-- uses: inspected_files
WITH cells AS (
    SELECT file_id, (place - 1)::INT AS pos, field, item ->> field AS raw_value
    FROM inspected_files,
        unnest(items) WITH ORDINALITY AS r(item, place),
        unnest(['id', 'rating', 'metacritic', 'playtime']) AS f(field)
    WHERE verdict IN ('ok', 'bad_id')
)
SELECT file_id, pos, field,
    CASE
        WHEN NOT regexp_full_match(raw_value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN 'not_number'
        WHEN field = 'rating' THEN NULL
        WHEN try_cast(raw_value AS DOUBLE) % 1 != 0 THEN 'fraction'
        WHEN try_cast(raw_value AS BIGINT) IS NULL THEN 'too_large'
    END AS reason,
    raw_value
FROM cells
WHERE raw_value IS NOT NULL AND reason IS NOT NULL
