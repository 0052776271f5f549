-- One row per result of each good page that a run reaches.
-- uses: reached_pages
SELECT run_id, base_url, page_size, started_at, page, (place - 1)::INT AS pos, element,
    CASE WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(element ->> '$.id' AS BIGINT) END AS game_id
FROM reached_pages, unnest(json_extract(doc, '$.results[*]')) WITH ORDINALITY AS r(element, place)
WHERE verdict = 'good'
