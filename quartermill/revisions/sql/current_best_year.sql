-- uses: latest_observations
SELECT series_id, year AS best_year, round(sum(value), 6) AS summed_value
FROM latest_observations
WHERE period SIMILAR TO 'Q0[1-4]'
GROUP BY series_id, year
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY summed_value DESC NULLS LAST, year) = 1
