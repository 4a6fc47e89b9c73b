-- uses: clean_observations, registry_lines
SELECT duration_code, preliminary, count(*) AS figure_count,
  count(*) FILTER (revision <> 0) AS revised_count,
  count(*) FILTER (sign(first_value) * sign(last_value) < 0) AS sign_changes,
  round(sum(revision), 6) / count(*) AS mean_revision,
  round(sum(abs(revision)), 6) / count(*) AS mean_abs_revision
FROM (
  SELECT series_id,
    first(value ORDER BY released_at, file_id, line_no) AS first_value,
    last(value ORDER BY released_at, file_id, line_no) AS last_value,
    round(last_value - first_value, 6) AS revision,
    first(
      ifnull(regexp_matches(footnote_codes, '(^|,) *P *(,|$)'), false)
      ORDER BY released_at, file_id, line_no
    ) AS preliminary
  FROM clean_observations
  WHERE period SIMILAR TO 'Q0[1-4]' AND isfinite(value)
  GROUP BY series_id, year, period
  HAVING min(released_at) < max(released_at)
)
JOIN (SELECT DISTINCT series_id, duration_code FROM registry_lines WHERE duration_code <> '')
  USING (series_id)
GROUP BY duration_code, preliminary
