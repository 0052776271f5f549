-- uses: read_details as json_records, typed_records
SELECT request_id, response_id, fetched_at, name, rating, metacritic, playtime
FROM typed_records
WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
