-- uses: described_games
WITH years AS (
    SELECT release_year, count(*) AS total FROM described_games GROUP BY release_year
), shares AS (
    SELECT release_year, platform, count(*) AS games,
        count(*) FILTER (len(platform_names) = 1) AS exclusives, count(*) / total AS share
    FROM described_games JOIN years USING (release_year), unnest(platform_names) AS p(platform)
    GROUP BY release_year, platform, total
)
SELECT s.*, if(y.total IS NULL, NULL, coalesce(before.share, 0)) AS previous_share
FROM shares AS s
LEFT JOIN years AS y ON y.release_year = s.release_year - 1
LEFT JOIN shares AS before ON before.release_year = y.release_year AND before.platform = s.platform
