-- Each detail response once. doc is its body if it succeeded, else null.
SELECT *,
    CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
        THEN try_cast(body AS JSON) END AS doc,
    CASE WHEN json_exists(doc, '$.description') THEN doc ->> '$.description'
        ELSE 'No description available' END AS description
FROM (SELECT DISTINCT * FROM detail_responses)
