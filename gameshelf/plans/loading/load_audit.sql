-- uses: waiting_records as incoming, games as stored, keyed_records
WITH outcomes AS (
    SELECT snapshot_id,
        CASE
            WHEN id IS NULL THEN 'given_key'
            WHEN id IN (SELECT id FROM games) THEN 'already_stored'
            WHEN first_value(id) OVER same_key IS NULL THEN 'displaced'
            WHEN row_number() OVER same_key > 1 THEN 'repeated'
            ELSE 'inserted'
        END AS outcome
    FROM keyed_records
    WINDOW same_key AS (PARTITION BY stored_id ORDER BY load_order)
)
SELECT snapshot_id, count(*) AS records,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'given_key') AS given_key,
    count(*) FILTER (outcome = 'already_stored') AS already_stored,
    count(*) FILTER (outcome = 'displaced') AS displaced,
    count(*) FILTER (outcome = 'repeated') AS repeated
FROM outcomes
GROUP BY snapshot_id
