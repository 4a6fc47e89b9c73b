-- uses: latest_observations, latest_population
SELECT series_id, year, value AS q1_value, population, value * 1e6 / population AS value_per_million
FROM latest_observations
LEFT JOIN (FROM latest_population WHERE nation = 'United States') USING (year)
WHERE period = 'Q01'
