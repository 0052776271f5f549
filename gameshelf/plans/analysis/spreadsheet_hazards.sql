WITH texts AS (
    UNPIVOT (SELECT id AS game_id, COLUMNS(* EXCLUDE (rating))::VARCHAR FROM games)
    ON COLUMNS(* EXCLUDE (game_id)) INTO NAME column_name VALUE cell
), cells AS (
    SELECT game_id AS id, column_name, cell,
        regexp_full_match(cell, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') AS is_number
    FROM texts
)
SELECT id, column_name, 'cut_off' AS hazard FROM cells
WHERE length(regexp_replace(cell, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 32767
UNION ALL
SELECT id, column_name, 'formula' FROM cells
WHERE left(cell, 1) IN ('=', '+', '-', '@') AND NOT is_number
UNION ALL
SELECT id, column_name, 'control_character' FROM cells
WHERE regexp_matches(cell, '[\x00-\x08\x0b\x0c\x0e-\x1f]')
UNION ALL
SELECT id, column_name, 'rounded' FROM cells
WHERE is_number AND regexp_matches(replace(cell, '.', ''), '^[-+]?0*[1-9]\d{14,}[1-9]')
UNION ALL
SELECT id, column_name, 'leading_zeros' FROM cells WHERE is_number AND regexp_matches(cell, '^[-+]?0\d')
UNION ALL
SELECT id, 'rating', 'not_a_number' FROM games WHERE NOT isfinite(rating)
