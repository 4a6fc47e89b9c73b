-- uses: registry_lines, points
SELECT series_id, begin_year, begin_period, end_year, end_period,
  till - since + 1 AS expected_quarters,
  count(t) FILTER (t BETWEEN since AND till) AS present_quarters,
  count(t) FILTER (t NOT BETWEEN since AND till) AS outside_quarters
FROM (
  SELECT *, 4::BIGINT * begin_year + try_cast(begin_period[3] AS INTEGER) - 1 AS since,
    4::BIGINT * end_year + try_cast(end_period[3] AS INTEGER) - 1 AS till
  FROM (
    SELECT DISTINCT series_id, try_cast(begin_year AS INTEGER) AS begin_year, begin_period,
      try_cast(end_year AS INTEGER) AS end_year, end_period
    FROM registry_lines AS line
    WHERE series_id <> ''
      AND line.begin_year SIMILAR TO '[+-]?[0-9]+' AND line.end_year SIMILAR TO '[+-]?[0-9]+'
      AND begin_period SIMILAR TO 'Q0[1-4]' AND end_period SIMILAR TO 'Q0[1-4]'
  )
) AS spans
LEFT JOIN points USING (series_id)
WHERE since <= till
GROUP BY ALL
