-- uses: looked_up_entries
SELECT run_id,
    count(pos) AS wide_records,
    count(DISTINCT game_id) AS distinct_games,
    count(doc) AS narrow_records,
    count(pos) - count(doc) AS failed_lookups,
    count(doc) FILTER (NOT json_exists(doc, '$.description')) AS description_absent,
    count(doc) FILTER (description IS NULL) AS description_null,
    count(doc) FILTER (description = '') AS description_empty,
    count(doc) FILTER (json_exists(doc, '$.description') AND description != '') AS description_given
FROM harvest_runs LEFT JOIN looked_up_entries USING (run_id)
GROUP BY run_id
