-- uses: registry_lines, code_entries
SELECT
  series_id,
  sector_code, a.name AS sector_name,
  class_code, b.name AS class_name,
  measure_code, c.name AS measure_name,
  duration_code, d.name AS duration_name,
  seasonal, e.name AS seasonal_name,
  begin_year, begin_period, end_year, end_period,
  concat_ws(' — ', a.name, b.name, c.name, d.name, e.name) AS series_label
FROM registry_lines
LEFT JOIN code_entries a ON a.lookup = 'sector' AND a.code = sector_code
LEFT JOIN code_entries b ON b.lookup = 'class' AND b.code = class_code
LEFT JOIN code_entries c ON c.lookup = 'measure' AND c.code = measure_code
LEFT JOIN code_entries d ON d.lookup = 'duration' AND d.code = duration_code
LEFT JOIN code_entries e ON e.lookup = 'seasonal' AND e.code = seasonal
