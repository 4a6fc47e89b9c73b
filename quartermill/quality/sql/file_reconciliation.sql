-- uses: typed_observations
SELECT file_id, count(*) AS delivered_rows, count(*) - count(DISTINCT line_no) AS replayed_rows,
  count(DISTINCT line_no) FILTER (NOT passes) AS dropped_lines,
  count(DISTINCT line_no) FILTER (passes AND value IS NULL) AS null_value_lines,
  count(DISTINCT line_no) FILTER (passes AND value IS NOT NULL) AS valid_lines,
  max(line_no) - min(line_no) + 1 - count(DISTINCT line_no) AS missing_lines
FROM (
  SELECT *, ifnull(series_id <> '' AND year IS NOT NULL AND period <> '', false) AS passes
  FROM typed_observations
)
GROUP BY file_id
