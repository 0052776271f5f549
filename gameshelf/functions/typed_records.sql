-- The rows of json_records with the typed fields of their doc. They bring their description.
WITH spelled AS (
    SELECT *, [
        if(regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'), value, NULL)
        FOR value IN doc ->> ['$.id', '$.metacritic', '$.playtime', '$.rating']
    ] AS numbers
    FROM json_records
), conformed AS (
    SELECT *, [
        if(try_cast(value AS DOUBLE) % 1 = 0, try_cast(value AS BIGINT), NULL) FOR value IN numbers
    ] AS integers
    FROM spelled
)
SELECT * EXCLUDE (numbers, integers),
    integers[1] AS id,
    doc ->> '$.slug' AS slug,
    doc ->> '$.name' AS name,
    doc ->> '$.released' AS released,
    doc ->> '$.background_image' AS background_image,
    try_cast(numbers[4] AS DOUBLE) AS rating,
    integers[2] AS metacritic,
    integers[3] AS playtime,
    json_transform(doc -> '$.parent_platforms', '[{"platform": {"name": "VARCHAR"}}]')
        AS parent_platforms,
    json_transform(doc -> '$.genres', '[{"name": "VARCHAR"}]') AS genres
FROM conformed
