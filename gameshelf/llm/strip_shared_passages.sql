-- uses: document_words
WITH placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM document_words),
windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
  QUALIFY count(*) OVER ahead = 50),
repeats AS (SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
covered AS (SELECT doc_id, place + step AS place FROM repeats, range(50) AS steps(step)),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
  FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(rest, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
