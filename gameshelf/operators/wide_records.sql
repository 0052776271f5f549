-- The records of the wide harvest, and the order in which a load takes them.
-- uses: looked_up_entries
SELECT (started_at, run_id, page, pos) AS load_order, run_id, page, pos, element AS doc,
    if(e.doc IS NULL, 'Failed to retrieve description', description) AS description
FROM looked_up_entries AS e
