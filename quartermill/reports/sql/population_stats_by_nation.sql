-- uses: silver_population
SELECT nation, count(counted) AS num_years, avg(counted) AS mean_population,
  stddev_samp(counted) AS stddev_sample, stddev_pop(counted) AS stddev_whole
FROM (SELECT *, if(year BETWEEN 2013 AND 2018, population, NULL) AS counted FROM silver_population)
WHERE nation IS NOT NULL
GROUP BY nation
