-- Every line of the values files, trimmed and typed.
SELECT
  trim(series_id, ' ') AS series_id,
  CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]+ *') THEN try_cast(year AS INTEGER) END AS year,
  trim(period, ' ') AS period,
  CASE WHEN regexp_full_match(
    value, ' *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *'
  ) THEN try_cast(value AS DOUBLE) END AS value,
  nullif(trim(footnote_codes, ' '), '') AS footnote_codes,
  file_id, line_no, released_at, landed_at
FROM observations
