-- uses: typed_population
SELECT nation, year, row_number() OVER starts::INTEGER AS version_no, population,
  fetched_at AS valid_from, lead(fetched_at) OVER starts AS valid_to
FROM (
  SELECT *
  FROM (
    SELECT nation, year, fetched_at, last(population ORDER BY response_id, record_no) AS population
    FROM typed_population AS record
    WHERE nation IS NOT NULL AND year IS NOT NULL AND record.population > 0
    GROUP BY ALL
  )
  WINDOW answers AS (PARTITION BY nation, year ORDER BY fetched_at)
  QUALIFY population IS DISTINCT FROM lag(population) OVER answers
)
WINDOW starts AS (PARTITION BY nation, year ORDER BY fetched_at)
