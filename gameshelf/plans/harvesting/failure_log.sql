-- uses: harvest_resume_points, looked_up_entries
SELECT run_id, 'page' AS stage, stop_page AS page, NULL::INT AS pos, NULL::BIGINT AS request_id,
    stop_status AS status, outcome AS reason
FROM harvest_resume_points
WHERE outcome IN ('missing', 'failed', 'unreadable')
UNION ALL
SELECT run_id, 'detail', page, pos, game_id, status,
    CASE
        WHEN game_id IS NULL THEN 'no_id'
        WHEN response_id IS NULL THEN 'missing'
        WHEN status IS DISTINCT FROM 200 THEN 'failed'
        ELSE 'unreadable'
    END
FROM looked_up_entries
WHERE doc IS NULL
