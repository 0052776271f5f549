-- A catalog table without rows.
SELECT * FROM games WHERE false
