-- uses: latest_observations
-- The current finite quarterly values; t numbers the quarters of the calendar.
SELECT series_id, year, try_cast(period[3] AS INTEGER) AS quarter, value,
  4::BIGINT * year + quarter - 1 AS t
FROM latest_observations
WHERE period SIMILAR TO 'Q0[1-4]' AND isfinite(value)
