-- uses: clean_observations
SELECT series_id, year, period, value, footnote_codes, released_at, file_id,
  CASE WHEN landed_at < TIMESTAMP '2024-01-01' THEN 'kept'
    WHEN min(landed_at) OVER figure < TIMESTAMP '2024-01-01' THEN 'updated'
    ELSE 'inserted' END AS change_kind
FROM clean_observations
WINDOW figure AS (PARTITION BY series_id, year, period)
QUALIFY row_number() OVER (figure ORDER BY released_at DESC, file_id DESC, line_no DESC) = 1
