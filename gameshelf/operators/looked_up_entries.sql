-- Each listed entry with the latest answer to its lookup in the same run.
-- uses: listed_entries, read_details
WITH latest AS (
    SELECT * FROM read_details
    QUALIFY row_number() OVER (
        PARTITION BY run_id, request_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT e.*, d.response_id, d.status, d.body, d.doc, d.description
FROM listed_entries AS e
LEFT JOIN latest AS d ON d.run_id = e.run_id AND d.request_id = e.game_id
