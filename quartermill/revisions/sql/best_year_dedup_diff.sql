-- uses: ranked_years, current_best_year
SELECT *
FROM (
  SELECT 'latest' AS side, * FROM current_best_year
  UNION ALL SELECT 'all_rows', series_id, year, summed_value FROM ranked_years WHERE year_rank = 1
)
QUALIFY count(*) OVER (PARTITION BY series_id, best_year, summed_value) = 1
