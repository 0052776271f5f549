-- Each snapshot file with its verdict and the elements of its array.
WITH parsed AS (
    SELECT *, try_cast(content AS JSON) AS whole, json_extract(whole, '$[*]') AS items
    FROM snapshot_files
)
SELECT *,
    CASE
        WHEN content IS NULL THEN 'missing'
        WHEN whole IS NULL THEN 'malformed'
        WHEN json_type(whole) != 'ARRAY'
            OR list_bool_or([json_type(item) != 'OBJECT' FOR item IN items]) THEN 'not_records'
        WHEN list_bool_or([
            NOT regexp_full_match(id, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                OR try_cast(id AS BIGINT) IS NULL
                OR try_cast(id AS DOUBLE) % 1 != 0
            FOR id IN [item ->> '$.id' FOR item IN items] IF id IS NOT NULL]) THEN 'bad_id'
        ELSE 'ok'
    END AS verdict
FROM parsed
