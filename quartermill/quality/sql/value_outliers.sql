-- uses: points
SELECT series_id, year, quarter, value, median_value,
  round(median(distance) OVER (PARTITION BY series_id), 6) AS spread
FROM (
  SELECT *, round(median(value) OVER (PARTITION BY series_id), 6) AS median_value,
    round(abs(value - median_value), 6) AS distance
  FROM points
  QUALIFY count(*) OVER (PARTITION BY series_id) >= 8
)
QUALIFY spread > 0 AND distance > round(10 * spread, 6)
