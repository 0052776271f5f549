-- uses: read_details as json_records, typed_records
WITH marked AS (
    SELECT *, (rating, metacritic) IS DISTINCT FROM lag((rating, metacritic)) OVER (
        PARTITION BY request_id ORDER BY fetched_at, response_id) AS changed
    FROM typed_records
    WHERE doc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY request_id ORDER BY fetched_at, response_id) AS version
    FROM marked
)
SELECT request_id, version, rating, metacritic, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY request_id ORDER BY version) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY request_id, version, rating, metacritic
