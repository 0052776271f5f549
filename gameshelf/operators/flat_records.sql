-- The rows of nested_records with the catalog's columns. Of the named entities of HTML, this
-- statement knows only the common ones.
WITH stripped AS (
    SELECT *, regexp_replace(
        description,
        '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>'
            || '|<[a-z/!?][^>=]*(=\s*("[^"]*"|''[^'']*'')?[^>=]*)*>',
        '', 'g') AS text
    FROM nested_records
), decoded AS (
    SELECT * REPLACE (array_to_string([
        CASE
            WHEN regexp_full_match(piece, '&#\d+;?') THEN chr(trim(piece, '&#;')::INT)
            WHEN piece ILIKE '&#x%' THEN chr(('0' || trim(piece, '&#;'))::INT)
            ELSE coalesce(MAP {
                '&amp': '&', '&amp;': '&', '&apos;': '''', '&copy;': '©', '&eacute;': 'é',
                '&gt;': '>', '&hellip;': '…', '&lt;': '<', '&mdash;': '—', '&nbsp;': chr(160),
                '&quot;': '"', '&trade;': '™'
            }[piece], piece)
        END
        FOR piece IN regexp_extract_all(text, '&(#\d+;?|#[xX][0-9a-fA-F]+;?|\w+;|amp)?|[^&]*')
    ], '') AS text)
    FROM stripped
)
SELECT * EXCLUDE (text) REPLACE (
        coalesce(array_to_string([g.name FOR g IN genres], ', '), '') AS genres,
        trim(regexp_replace(replace(text, chr(65533), ''), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))
            AS description),
    released AS datereleased,
    if(released != '', split_part(released, '-', 1), NULL) AS yearreleased,
    coalesce(array_to_string([p.platform.name FOR p IN parent_platforms], ', '), '') AS platforms
FROM decoded
