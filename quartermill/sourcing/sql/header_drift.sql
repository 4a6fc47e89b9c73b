SELECT if(starts_with(name, 'pr.data.'), 'pr.data', name) AS file_kind,
  array_to_string([
    regexp_replace(cell, '^[\s\v]+|[\s\v]+$', '', 'g') FOR cell IN string_split(line, chr(9))
  ], '|') AS header,
  count(*) AS download_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
  SELECT string_split(url, '/')[-1] AS name, fetched_at,
    regexp_extract(body, '^\x{FEFF}?([^\n]*)', 1) AS line
  FROM downloads
  WHERE status = 200 AND body <> ''
)
WHERE regexp_matches(name, '^pr\.(data\.|(series|sector|class|measure|duration|seasonal)$)')
GROUP BY ALL
