-- The records of the sound snapshot files, and the order in which a load takes them.
-- uses: inspected_files
SELECT file_id, (place - 1)::INT AS pos, (saved_at, file_id, place) AS load_order, doc,
    doc ->> '$.description' AS description
FROM inspected_files, unnest(items) WITH ORDINALITY AS r(doc, place)
WHERE verdict = 'ok'
