SELECT file_id, line_no, series_id, year, period, value, footnote_codes,
  concat_ws(',',
    if(trim(series_id, ' ') <> '', NULL, 'valid_series_id'),
    if(regexp_full_match(year, ' *[+-]?[0-9]+ *') AND try_cast(year AS INTEGER) IS NOT NULL,
      NULL, 'valid_year'),
    if(trim(period, ' ') <> '', NULL, 'valid_period')
  ) AS broken_rules
FROM observations
WHERE broken_rules <> ''
