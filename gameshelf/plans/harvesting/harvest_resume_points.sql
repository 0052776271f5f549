-- uses: reached_pages
WITH progress AS (
    SELECT r.run_id, r.first_page,
        count(*) FILTER (verdict = 'good') AS good_pages,
        sum(json_array_length(doc, '$.results')) FILTER (verdict = 'good') AS results,
        max(verdict) FILTER (verdict != 'good') AS stop_verdict,
        max(status) FILTER (verdict != 'good') AS stop_status
    FROM harvest_runs AS r LEFT JOIN reached_pages USING (run_id)
    GROUP BY ALL
)
SELECT run_id,
    if(first_page + good_pages > 200, 'complete', coalesce(stop_verdict, 'missing')) AS outcome,
    good_pages,
    coalesce(results, 0)::BIGINT AS entries,
    if(outcome = 'complete', NULL, first_page + good_pages)::INT AS stop_page,
    stop_status,
    if(outcome = 'exhausted', NULL, stop_page) AS resume_page
FROM progress
