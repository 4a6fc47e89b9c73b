-- uses: gold_series_vs_population
SELECT * FROM gold_series_vs_population
