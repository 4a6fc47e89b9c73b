-- uses: points
SELECT series_id, year + quarter // 4 AS from_year, quarter % 4 + 1 AS from_quarter,
  lead(year - (quarter = 1)::BIGINT) OVER later::INTEGER AS to_year,
  lead((quarter + 2) % 4 + 1) OVER later AS to_quarter,
  lead(t) OVER later - t - 1 AS missing_quarters
FROM points
WINDOW later AS (PARTITION BY series_id ORDER BY t)
QUALIFY missing_quarters > 0
