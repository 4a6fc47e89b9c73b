-- Every line of every delivered values file but its header, as trimmed cells.
SELECT download_id, fetched_at, line_no, cells[1] AS series_id, cells[2] AS year,
  cells[3] AS period, cells[4] AS value, cells[5] AS footnote_codes
FROM (
  SELECT *, [
    trim(nullif(regexp_replace(cell, '^"([^"]*)"$', '\1'), ''), ' ')
    FOR cell IN regexp_extract_all(line || chr(9), '("[^"]*"|[^\t]*)\t', 1)
  ] AS cells
  FROM (
    SELECT download_id, fetched_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
      SELECT download_id, fetched_at, list_slice([
        line FOR line IN regexp_split_to_array(body, '\r?\n') IF regexp_matches(line, '[^ \t]')
      ], 2, -1) AS lines
      FROM downloads
      WHERE status = 200 AND starts_with(string_split(url, '/')[-1], 'pr.data.')
    )
  )
)
