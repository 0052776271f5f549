-- The last snapshot record of each id, flattened.
-- uses: snapshot_records as nested_records, flat_records
SELECT * FROM flat_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC, snapshot_id DESC, pos DESC) = 1
