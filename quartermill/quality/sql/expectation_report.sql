-- uses: typed_observations, described_series, typed_population
SELECT dataset, expectation, if(expectation = 'valid_value', 'warn', 'drop') AS on_violation,
  passed, checked - passed AS failed
FROM (
  SELECT 'silver_observations' AS dataset, count(*) AS checked,
    count(nullif(series_id, '')) AS valid_series_id, count(year) AS valid_year,
    count(nullif(period, '')) AS valid_period, count(value) AS valid_value
  FROM typed_observations
  UNION ALL BY NAME
  SELECT 'silver_series' AS dataset, count(*) AS checked,
    count(nullif(series_id, '')) AS valid_series_id
  FROM described_series
  UNION ALL BY NAME
  SELECT 'silver_population' AS dataset, count(*) AS checked,
    count(year) AS valid_year, count(*) FILTER (population > 0) AS valid_population
  FROM typed_population
) UNPIVOT (
  passed FOR expectation
  IN (valid_series_id, valid_year, valid_period, valid_value, valid_population)
)
