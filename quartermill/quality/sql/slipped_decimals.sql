-- uses: points, value_outliers
SELECT series_id, year, quarter, value, shift::INTEGER AS shift,
  round(value / pow(10, shift), 6) AS proposed_value, value_before, value_after
FROM (
  SELECT outlier.*, earlier.value AS value_before, later.value AS value_after,
    unnest([-3, -2, -1, 1, 2, 3]) AS shift
  FROM value_outliers AS outlier
  JOIN points AS earlier ON earlier.series_id = outlier.series_id
    AND 4 * earlier.year::BIGINT + earlier.quarter = 4 * outlier.year::BIGINT + outlier.quarter - 1
  JOIN points AS later ON later.series_id = outlier.series_id
    AND 4 * later.year::BIGINT + later.quarter = 4 * outlier.year::BIGINT + outlier.quarter + 1
), LATERAL (
  SELECT round(abs(value / pow(10, shift) - (value_before + value_after) / 2), 6) AS miss,
    round(abs(value - (value_before + value_after) / 2), 6) AS jump
)
WHERE miss <= round(least(3 * spread, abs(value_before + value_after) / 4), 6)
  AND jump > round(10 * spread, 6)
QUALIFY row_number() OVER (PARTITION BY series_id, year, quarter ORDER BY miss, shift) = 1
