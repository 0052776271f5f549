-- The table stored after the flat records in incoming have been loaded into it.
-- uses: keyed_records
SELECT * FROM stored
UNION ALL BY NAME
SELECT * EXCLUDE (load_order) REPLACE (stored_id AS id)
FROM keyed_records
WHERE stored_id NOT IN (SELECT id FROM stored)
QUALIFY row_number() OVER (PARTITION BY stored_id ORDER BY load_order) = 1
