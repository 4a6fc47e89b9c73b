-- uses: points, registry_lines
SELECT series_id, year, quarter, value, 100 * value / base AS rebased_value
FROM points
JOIN (
  SELECT series_id, round(avg(value), 6) AS base
  FROM points
  WHERE year = 2019
  GROUP BY series_id
  HAVING count(*) = 4 AND base > 0
) USING (series_id)
WHERE series_id IN (SELECT series_id FROM registry_lines WHERE duration_code = '3')
