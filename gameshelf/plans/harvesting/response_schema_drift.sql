-- uses: read_details
WITH members AS (
    SELECT fetched_at, m.key AS field,
        CASE
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN m.type = 'VARCHAR' THEN 'string'
            ELSE lower(m.type)
        END AS json_type
    FROM read_details, json_each(doc) AS m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
)
SELECT field, json_type, count(*) AS responses,
    count(*) / (SELECT count(doc) FROM read_details) AS share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members
GROUP BY field, json_type
