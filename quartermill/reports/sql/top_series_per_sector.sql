-- uses: complete_years, sector_units
SELECT sector_code, duration_code, year, row_number() OVER league::INTEGER AS place,
  series_id, total AS summed_value
FROM complete_years JOIN sector_units USING (series_id)
WINDOW league AS (PARTITION BY sector_code, duration_code, year ORDER BY total DESC, series_id)
QUALIFY place <= 3
