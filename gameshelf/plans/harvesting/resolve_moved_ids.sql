-- uses: read_details
WITH RECURSIVE moves AS (
    SELECT request_id, last((doc ->> '$.id')::BIGINT ORDER BY fetched_at, response_id) AS next_id
    FROM read_details
    WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
        AND try_cast(doc ->> '$.id' AS BIGINT) IS NOT NULL
    GROUP BY request_id
    HAVING next_id != request_id
), walks AS (
    SELECT request_id, next_id AS reached, [request_id] AS visited FROM moves
    UNION ALL
    SELECT w.request_id, m.next_id, list_append(w.visited, w.reached)
    FROM walks AS w JOIN moves AS m ON m.request_id = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
), ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT request_id FROM moves)
)
SELECT request_id, next_id, reached AS final_id, len(visited) AS hops, reached IS NULL AS endless
FROM moves LEFT JOIN ends USING (request_id)
