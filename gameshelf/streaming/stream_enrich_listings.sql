-- uses: read_details
WITH entries AS (
    SELECT response_id AS page_response_id, (place - 1)::INT AS pos, run_id, page, fetched_at,
        CASE WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> '$.id' AS BIGINT) END AS game_id
    FROM page_responses,
        unnest(json_extract(try_cast(body AS JSON), '$.results[*]'))
            WITH ORDINALITY AS r(element, place)
    WHERE status = 200
)
SELECT page_response_id, pos, e.run_id, page, game_id, d.response_id AS detail_response_id,
    if(d.doc IS NULL, 'Failed to retrieve description', d.description) AS description
FROM entries AS e
LEFT JOIN read_details AS d
    ON d.run_id = e.run_id AND d.request_id = e.game_id AND d.doc IS NOT NULL
    AND d.fetched_at BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY page_response_id, pos ORDER BY d.fetched_at, d.response_id) = 1
