-- uses: described_games
WITH checked AS (
    SELECT id, unnest([
        if(coalesce(name, '') = '', 'no_name', NULL),
        if(datereleased != '' AND (
            NOT regexp_full_match(datereleased, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR datereleased < '0001'
            OR try_cast(datereleased AS DATE) IS NULL), 'bad_date', NULL),
        if(isnan(rating) OR rating NOT BETWEEN 0 AND 5, 'rating_range', NULL),
        if(metacritic NOT BETWEEN 0 AND 100, 'metacritic_range', NULL),
        if(playtime < 0, 'negative_playtime', NULL),
        if(lacks_description, 'no_description', NULL),
        if(slug != '' AND count(*) OVER (PARTITION BY slug) > 1, 'shared_slug', NULL)
    ]) AS violation
    FROM described_games
)
SELECT * FROM checked WHERE violation IS NOT NULL
