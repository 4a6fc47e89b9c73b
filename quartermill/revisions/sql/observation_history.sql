-- uses: clean_observations
SELECT series_id, year, period, row_number() OVER starts::INTEGER AS version_no, value,
  released_at AS valid_from, lead(released_at) OVER starts AS valid_to
FROM (
  SELECT *
  FROM (
    SELECT series_id, year, period, released_at, last(value ORDER BY file_id, line_no) AS value
    FROM clean_observations
    GROUP BY ALL
  )
  WINDOW releases AS (PARTITION BY series_id, year, period ORDER BY released_at)
  QUALIFY row_number() OVER releases = 1 OR value IS DISTINCT FROM lag(value) OVER releases
)
WINDOW starts AS (PARTITION BY series_id, year, period ORDER BY released_at)
