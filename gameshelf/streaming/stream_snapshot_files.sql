-- uses: inspected_files
SELECT timezone('UTC', saved_at)::DATE AS saved_on,
    count(*) FILTER (verdict = 'ok') AS accepted_files,
    count(*) FILTER (verdict != 'ok') AS rejected_files,
    sum(if(verdict = 'ok', len(items), 0))::BIGINT AS records,
    sum(if(verdict = 'ok', len([i FOR i IN items IF (i ->> '$.id') IS NULL]), 0))::BIGINT
        AS records_without_id
FROM inspected_files
GROUP BY saved_on
