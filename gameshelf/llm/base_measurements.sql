-- uses: document_words
WITH starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM document_words),
repeats AS (
  SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY doc_id),
lined AS (
  SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM document_words)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
