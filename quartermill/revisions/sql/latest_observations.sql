-- uses: clean_observations
SELECT series_id, year, period, value, footnote_codes, released_at, file_id,
  count(*) OVER figure AS row_count
FROM clean_observations
WINDOW figure AS (PARTITION BY series_id, year, period)
QUALIFY row_number() OVER (figure ORDER BY released_at DESC, file_id DESC, line_no DESC) = 1
