-- uses: read_details
WITH decisive AS (
    SELECT request_id AS id, fetched_at, count(doc) OVER (
        PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS records_from_here
    FROM read_details
    WHERE status = 404 OR doc IS NOT NULL
), judged AS (
    SELECT id, max(fetched_at) AS checked_at,
        min(fetched_at) FILTER (records_from_here = 0) AS missing_since
    FROM decisive
    GROUP BY id
)
SELECT id, name,
    CASE WHEN missing_since IS NOT NULL THEN 'withdrawn'
        WHEN checked_at IS NOT NULL THEN 'confirmed' ELSE 'unchecked' END AS state,
    checked_at, missing_since
FROM games LEFT JOIN judged USING (id)
