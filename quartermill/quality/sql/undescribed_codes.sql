-- uses: registry_lines, code_entries
SELECT used.lookup, used.code, if(count(entry.code) = 0, 'no_entry', 'no_text') AS reason,
  count(DISTINCT series_id) AS series_count
FROM (
  SELECT series_id, unnest(['sector', 'class', 'measure', 'duration', 'seasonal']) AS lookup,
    unnest([sector_code, class_code, measure_code, duration_code, seasonal]) AS code
  FROM registry_lines
) AS used
LEFT JOIN code_entries AS entry ON entry.lookup = used.lookup AND entry.code = used.code
WHERE series_id <> '' AND used.code <> ''
GROUP BY used.lookup, used.code
HAVING count(nullif(name, '')) = 0
