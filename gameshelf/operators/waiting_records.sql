-- The snapshot records, and the order in which a load takes them.
SELECT *, (saved_at, snapshot_id, pos) AS load_order FROM snapshot_records
