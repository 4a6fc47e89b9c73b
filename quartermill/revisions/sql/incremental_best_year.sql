-- uses: clean_observations, current_best_year
SELECT *, series_id IN (
  SELECT series_id FROM clean_observations
  WHERE period SIMILAR TO 'Q0[1-4]' AND landed_at >= TIMESTAMP '2024-11-08'
) AS refreshed
FROM current_best_year
