-- uses: normalised_words
WITH windows AS (
  SELECT id AS item_id, least(len(words), 13) AS size, words[start:start + 12] AS content
  FROM normalised_words, generate_series(1, greatest(len(words) - 12, 1)) AS starts (start)
  WHERE origin = 'benchmark' AND len(words) > 0
), occurrences AS (
  SELECT id, size, start, words[start:start + size - 1] AS content
  FROM normalised_words, (SELECT DISTINCT size FROM windows),
    generate_series(1, len(words) - size + 1) AS starts (start)
  WHERE origin = 'documents'
), hits AS (
  SELECT id, item_id, unnest(range(start, start + size)) AS place
  FROM occurrences JOIN windows USING (size, content)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
  count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), ''))
    AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM normalised_words LEFT JOIN hits USING (id)
WHERE origin = 'documents'
GROUP BY id
