-- uses: clean_observations
SELECT year, code, count(*) AS row_count, count(DISTINCT series_id) AS series_count
FROM (
  SELECT year, series_id,
    unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(footnote_codes, ',')])) AS code
  FROM clean_observations
)
WHERE code <> ''
GROUP BY year, code
