-- The records of the narrow harvest, and the order in which a load takes them.
-- uses: looked_up_entries
SELECT (started_at, run_id, page, pos) AS load_order, run_id, page, pos, doc, description
FROM looked_up_entries
WHERE doc IS NOT NULL
