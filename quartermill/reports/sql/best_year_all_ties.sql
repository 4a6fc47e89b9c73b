-- uses: yearly_sums
SELECT series_id, year AS best_year, summed_value,
  count(*) OVER (PARTITION BY series_id, summed_value) AS tied_years
FROM yearly_sums
QUALIFY summed_value IS NOT DISTINCT FROM max(summed_value) OVER (PARTITION BY series_id)
