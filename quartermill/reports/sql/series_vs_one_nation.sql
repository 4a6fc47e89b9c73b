-- uses: values_per_capita
SELECT year, q1_value, population
FROM values_per_capita
WHERE series_id = 'PRS30006032'
ORDER BY year
