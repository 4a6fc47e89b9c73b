-- uses: yearly_sums
SELECT *, row_number() OVER best_first::INTEGER AS year_rank
FROM yearly_sums
WINDOW best_first AS (PARTITION BY series_id ORDER BY summed_value DESC NULLS LAST, year)
