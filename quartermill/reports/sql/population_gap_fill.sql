-- uses: latest_population
SELECT *, population / max(population) OVER (
  PARTITION BY nation ORDER BY year::BIGINT RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
) AS growth_factor
FROM (
  SELECT nation, year, population::DOUBLE AS population, false AS estimated FROM latest_population
  UNION ALL
  SELECT nation, (year + step)::INTEGER, population + rise * step / run, true
  FROM (
    SELECT *, lead(year) OVER later - year::BIGINT AS run,
      lead(population) OVER later - population AS rise
    FROM latest_population
    WINDOW later AS (PARTITION BY nation ORDER BY year)
  )
  JOIN range(1, 6) AS steps (step) ON step < run AND run <= 6
)
