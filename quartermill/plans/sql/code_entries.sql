-- The first two columns of all five code lists.
SELECT lookup, trim(nullif(code, ''), ' ') AS code, trim(nullif(name, ''), ' ') AS name
FROM (
  SELECT 'sector', #1, #2 FROM sector_codes
  UNION ALL SELECT 'class', #1, #2 FROM class_codes
  UNION ALL SELECT 'measure', #1, #2 FROM measure_codes
  UNION ALL SELECT 'duration', #1, #2 FROM duration_codes
  UNION ALL SELECT 'seasonal', #1, #2 FROM seasonal_codes
) AS entries (lookup, code, name)
