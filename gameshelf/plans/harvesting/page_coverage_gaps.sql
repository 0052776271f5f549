-- uses: listed_entries
WITH uncovered AS (
    SELECT base_url, page_size, unnest(range(1, page))::INT AS page FROM listed_entries
    EXCEPT
    SELECT base_url, page_size, page FROM listed_entries
), ranged AS (
    SELECT *, page - row_number() OVER (PARTITION BY base_url, page_size ORDER BY page) AS gap
    FROM uncovered
)
SELECT base_url, page_size, min(page) AS gap_first, max(page) AS gap_last,
    count(*)::INT AS gap_pages
FROM ranged
GROUP BY base_url, page_size, gap
