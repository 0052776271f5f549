-- The records of both harvests, told apart by side.
-- uses: wide_records, narrow_records
SELECT 'listed' AS side, * FROM wide_records
UNION ALL
SELECT 'detail', * FROM narrow_records
