-- uses: population_records
SELECT response_id, fetched_at, record_no,
  record ->> 'Nation' AS nation,
  try_cast(trunc(try_cast(record ->> 'Year' AS DOUBLE)) AS INTEGER) AS year,
  try_cast(trunc(try_cast(record ->> 'Population' AS DOUBLE)) AS BIGINT) AS population
FROM population_records
