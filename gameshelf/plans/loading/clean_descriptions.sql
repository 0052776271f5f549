-- uses: snapshot_records as nested_records, flat_records
SELECT snapshot_id, pos, id, description FROM flat_records
