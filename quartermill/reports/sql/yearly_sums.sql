-- uses: clean_observations
SELECT series_id, year, round(sum(value), 6) AS summed_value, count(*) AS row_count
FROM clean_observations
WHERE period SIMILAR TO 'Q0[1-4]'
GROUP BY ALL
