-- uses: waiting_records as incoming, games as stored, keyed_records
SELECT snapshot_id, pos, name, stored_id AS assigned_id,
    (SELECT count(*) FROM incoming WHERE id = k.stored_id AND load_order > k.load_order)
        AS displaced_records
FROM keyed_records AS k
WHERE id IS NULL
