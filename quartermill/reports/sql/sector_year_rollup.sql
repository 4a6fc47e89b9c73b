-- uses: points, sector_units
SELECT duration_code,
  ['sector_year', 'sector', 'year', 'all'][grouping(sector_code, year) + 1] AS grain,
  sector_code, year, count(*) AS point_count, count(DISTINCT series_id) AS series_count,
  round(sum(value), 6) / count(*) AS mean_value
FROM points JOIN sector_units USING (series_id)
GROUP BY duration_code, CUBE (sector_code, year)
