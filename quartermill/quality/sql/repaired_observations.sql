SELECT file_id, line_no, new_id AS series_id, new_year::INTEGER AS year, new_period AS period,
  CASE WHEN regexp_full_match(
    new_value, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN'
  ) THEN try_cast(new_value AS DOUBLE) END AS value,
  nullif(trim(footnote_codes, ' '), '') AS footnote_codes,
  repaired
FROM (
  SELECT *,
    ' ' || chr(9) || chr(160) AS padding,
    upper(trim(series_id, padding)) AS new_id,
    trim(year, padding) AS new_year,
    upper(trim(period, padding)) AS code,
    if(code IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5'), 'Q0' || code[2], code) AS new_period,
    trim(value, padding) AS bare,
    if(bare GLOB '*[0-9][*]', bare[:-2], bare) AS unstarred,
    if(
      regexp_full_match(unstarred, '[+-]?[0-9]+,[0-9]+') AND unstarred NOT LIKE '%,___',
      replace(unstarred, ',', '.'),
      unstarred
    ) AS new_value,
    concat_ws(
      ',',
      if(new_id <> trim(series_id, ' '), 'series_id', NULL),
      if(new_year <> trim(year, ' '), 'year', NULL),
      if(new_period <> trim(period, ' '), 'period', NULL),
      if(new_value <> trim(value, ' '), 'value', NULL)
    ) AS repaired
  FROM observations
)
WHERE repaired <> '' AND new_id <> '' AND new_period <> ''
  AND regexp_full_match(new_year, '[+-]?[0-9]+') AND try_cast(new_year AS INTEGER) IS NOT NULL
