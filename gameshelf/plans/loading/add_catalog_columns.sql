-- uses: read_details
WITH latest AS (
    SELECT request_id, key, type,
        if(key = 'age_rating' AND type = 'OBJECT', value ->> '$.from', value ->> '$') AS text
    FROM read_details, json_each(doc) AS member
    WHERE key IN ('ratings_count', 'website', 'age_rating')
    QUALIFY row_number() OVER (
        PARTITION BY request_id, key ORDER BY fetched_at DESC, response_id DESC, member.id DESC) = 1
), typed AS (
    SELECT *, if(
        regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND try_cast(text AS DOUBLE) % 1 = 0,
        try_cast(text AS BIGINT), NULL) AS whole
    FROM latest
), added AS (
    SELECT request_id AS id,
        max(whole) FILTER (key = 'ratings_count') AS ratings_count,
        max(text) FILTER (key = 'website' AND type = 'VARCHAR') AS website,
        max(whole) FILTER (key = 'age_rating') AS age_rating
    FROM typed
    GROUP BY request_id
)
SELECT * FROM games LEFT JOIN added USING (id)
