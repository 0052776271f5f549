-- For each game, the latest real description that a lookup brought.
-- uses: read_details as json_records, typed_records as nested_records, flat_records
SELECT request_id, response_id, description
FROM flat_records
WHERE json_type(doc, '$.description') = 'VARCHAR'
    AND description NOT IN ('', 'No description available', 'Failed to retrieve description')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
