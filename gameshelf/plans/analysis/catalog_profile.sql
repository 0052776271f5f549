WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (rating + 0.0 AS rating) FROM games)
), cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS total_rows, count(name) - count(cell) AS null_values,
    count(DISTINCT cell) AS distinct_values,
    if(column_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_values,
    if(column_type = 'VARCHAR', max(length(cell)), NULL) AS max_length
FROM (DESCRIBE games) LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_type
