SELECT * EXCLUDE (saved_at), 11 AS keys_present FROM snapshot_records
