-- uses: gold_series_best_year
SELECT * FROM gold_series_best_year
