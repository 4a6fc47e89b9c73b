-- uses: typed_population
SELECT nation, year,
  last(population ORDER BY fetched_at, response_id, record_no) AS population,
  last(response_id ORDER BY fetched_at, response_id, record_no) AS response_id,
  count(*) AS record_count
FROM typed_population AS record
WHERE nation IS NOT NULL AND year IS NOT NULL AND record.population > 0
GROUP BY nation, year
