-- uses: clean_observations
SELECT as_of, series_id, year AS best_year, round(sum(value), 6) AS summed_value
FROM (
  SELECT as_of, series_id, year, period, last(value ORDER BY released_at, file_id, line_no) AS value
  FROM clean_observations
  JOIN unnest(['2023-01-01', '2024-01-01', '2025-01-01']::DATE[]) AS dates (as_of)
    ON landed_at < as_of
  WHERE period SIMILAR TO 'Q0[1-4]'
  GROUP BY ALL
)
GROUP BY as_of, series_id, year
QUALIFY row_number() OVER (
  PARTITION BY as_of, series_id ORDER BY summed_value DESC NULLS LAST, year
) = 1
