-- uses: best_complete_year, registry_lines
SELECT coalesce(code, '') AS sector_code, best_year, count(*) AS series_count,
  count(*) / sum(count(*)) OVER (PARTITION BY code) AS share
FROM best_complete_year
LEFT JOIN (
  SELECT DISTINCT series_id, sector_code AS code FROM registry_lines WHERE sector_code <> ''
) USING (series_id)
GROUP BY code, best_year
