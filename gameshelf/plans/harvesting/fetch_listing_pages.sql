-- uses: reached_pages, harvest_resume_points
WITH requested AS (
    SELECT run_id, page, status, body FROM reached_pages
    UNION ALL
    SELECT run_id, stop_page, NULL, NULL FROM harvest_resume_points WHERE outcome = 'missing'
)
SELECT run_id, page, base_url || 'games?page=' || page || '&page_size=' || page_size AS url,
    status, body
FROM requested JOIN harvest_runs USING (run_id)
