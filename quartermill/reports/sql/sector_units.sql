-- uses: registry_lines
SELECT DISTINCT series_id, sector_code, duration_code
FROM registry_lines
WHERE sector_code <> '' AND duration_code <> ''
