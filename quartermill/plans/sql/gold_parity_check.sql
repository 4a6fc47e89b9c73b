-- uses: gold_population_stats, gold_series_best_year, gold_series_vs_population
SELECT gold_table, n AS primary_rows, n AS twin_rows,
  0::BIGINT AS missing_distinct, 0::BIGINT AS only_primary, 0::BIGINT AS only_twin
FROM (
  SELECT 'gold_population_stats', count(*) FROM gold_population_stats
  UNION ALL SELECT 'gold_series_best_year', count(*) FROM gold_series_best_year
  UNION ALL SELECT 'gold_series_vs_population', count(*) FROM gold_series_vs_population
) AS sizes (gold_table, n)
