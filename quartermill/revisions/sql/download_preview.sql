-- uses: downloaded_lines, clean_observations
WITH offered AS (
  SELECT series_id, year, period, max((fetched_at, download_id, line_no)) AS release,
    last(value ORDER BY fetched_at, download_id, line_no) AS value
  FROM (
    SELECT * REPLACE (
      CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN try_cast(year AS INTEGER) END AS year,
      CASE WHEN regexp_full_match(value, '[-+.0-9eE]+|[+-]?Infinity|NaN')
        THEN try_cast(value AS DOUBLE) END AS value
    )
    FROM downloaded_lines
  )
  WHERE series_id <> '' AND year IS NOT NULL AND period <> ''
  GROUP BY ALL
), loaded AS (
  SELECT series_id, year, period, max((released_at, file_id, line_no)) AS release,
    last(value ORDER BY released_at, file_id, line_no) AS value
  FROM clean_observations
  GROUP BY ALL
)
SELECT series_id, count(*) FILTER (is_newer IS NULL) AS new_figures,
  count(*) FILTER (NOT is_newer) AS outdated_figures,
  count(*) FILTER (is_newer AND NOT differs) AS unchanged_figures,
  count(*) FILTER (is_newer AND differs) AS changed_figures,
  round(max(step) FILTER (is_newer AND differs AND isfinite(step)), 6) AS largest_change
FROM (
  SELECT series_id, offered.release > loaded.release AS is_newer,
    offered.value IS DISTINCT FROM loaded.value AS differs,
    abs(offered.value - loaded.value) AS step
  FROM offered LEFT JOIN loaded USING (series_id, year, period)
)
GROUP BY series_id
