-- The rows of incoming with the key under which a load into stored would put each.
WITH counted AS (
    SELECT *,
        count(*) FILTER (id IS NULL) OVER (ORDER BY load_order) AS keyless,
        coalesce((SELECT max(id) FROM stored), first_value(id) OVER (ORDER BY load_order), 0)
            AS start
    FROM incoming
)
SELECT *, coalesce(
    id, keyless + greatest(start, max(id::HUGEINT - keyless) OVER (ORDER BY load_order))
)::BIGINT AS stored_id
FROM counted
