-- uses: best_year_all_ties
SELECT series_id, max(best_year) AS best_year, max(summed_value) AS summed_value
FROM best_year_all_ties
GROUP BY series_id
