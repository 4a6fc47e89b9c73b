-- uses: clean_observations, silver_population, registry_lines, code_entries
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
  count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_copies
FROM unnest([
  'observations', 'population_responses', 'series_registry',
  'sector_codes', 'class_codes', 'measure_codes', 'duration_codes', 'seasonal_codes'
]) AS names (table_name)
LEFT JOIN (
  SELECT 'observations', count(*) FROM clean_observations GROUP BY series_id, year, period
  UNION ALL
  SELECT 'population_responses', count(*) FROM silver_population
  WHERE nation IS NOT NULL GROUP BY nation, year
  UNION ALL
  SELECT 'series_registry', count(*) FROM registry_lines WHERE series_id <> '' GROUP BY series_id
  UNION ALL
  SELECT lookup || '_codes', count(*) FROM code_entries WHERE code <> '' GROUP BY lookup, code
) AS counted (table_name, copies) USING (table_name)
GROUP BY table_name
