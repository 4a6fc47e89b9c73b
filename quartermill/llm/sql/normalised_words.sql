-- The words of every document and benchmark item, with A-Z in lower case. Ids must be unique.
SELECT origin, id, regexp_extract_all(
  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
) AS words
FROM (
  SELECT 'documents' AS origin, doc_id AS id, text FROM documents
  UNION ALL
  SELECT 'benchmark', item_id, text FROM benchmark
)
