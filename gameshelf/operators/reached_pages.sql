-- The pages that each run reaches: its good ones, and the one that stops it if it came.
WITH latest AS (
    SELECT *, try_cast(body AS JSON) AS doc
    FROM page_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
), judged AS (
    SELECT *,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_array_length(doc, '$.results') > 0 THEN 'good'
            ELSE 'exhausted'
        END AS verdict
    FROM latest JOIN harvest_runs USING (run_id)
    WHERE page BETWEEN first_page AND 200
)
SELECT *
FROM judged AS this
WHERE page - first_page = (
    SELECT count(*) FROM judged
    WHERE run_id = this.run_id AND page < this.page AND verdict = 'good')
