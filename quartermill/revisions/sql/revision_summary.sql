-- uses: clean_observations
SELECT series_id, count(*) AS figure_count, count(*) FILTER (revision <> 0) AS revised_count,
  round(sum(revision), 6) AS net_revision,
  avg(abs(revision)) FILTER (revision <> 0) AS mean_abs_revision,
  max(abs(revision)) FILTER (revision <> 0) AS max_abs_revision
FROM (
  SELECT series_id, round(
    last(value ORDER BY released_at, file_id, line_no)
    - first(value ORDER BY released_at, file_id, line_no), 6
  ) AS revision
  FROM clean_observations
  WHERE isfinite(value)
  GROUP BY series_id, year, period
)
GROUP BY series_id
