SELECT column_name, count(line_no) AS row_count,
  count(line_no) FILTER (cell IS NULL) AS null_count,
  count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
  count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
  count(DISTINCT nullif(trim(cell, ' '), '')) AS distinct_count,
  max(length(cell))::INTEGER AS max_length
FROM unnest(['series_id', 'year', 'period', 'value', 'footnote_codes']) AS names (column_name)
LEFT JOIN (
  FROM observations
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (series_id, year, period, value, footnote_codes))
) USING (column_name)
GROUP BY column_name
