-- uses: points, registry_lines
SELECT series_id, quarter, deviation_count, if(abs(factor) <= 1e-9, 0, factor) AS seasonal_factor
FROM (
  SELECT series_id, quarter, count(*) AS deviation_count,
    avg(deviation) - avg(avg(deviation)) OVER (PARTITION BY series_id) AS factor
  FROM (
    SELECT series_id, quarter,
      value - (sum(value) OVER five + sum(value) OVER three) / 8 AS deviation
    FROM points
    WHERE series_id IN (SELECT series_id FROM registry_lines WHERE seasonal = 'U')
    WINDOW five AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING),
      three AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)
    QUALIFY count(*) OVER five = 5
  )
  GROUP BY series_id, quarter
  QUALIFY count(*) OVER (PARTITION BY series_id) = 4
)
