-- uses: offered_descriptions, described_games
SELECT id, g.description AS old_description, coalesce(f.description, g.description) AS description,
    response_id
FROM described_games AS g LEFT JOIN offered_descriptions AS f ON request_id = id
WHERE lacks_description
