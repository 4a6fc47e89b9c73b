SELECT column_name, cell, trim(cell, ' ' || chr(9) || chr(160)) AS repaired, row_count,
  bool_or(cell = repaired) OVER (PARTITION BY column_name, repaired) AS joins_existing
FROM (
  SELECT 'series_id', trim(series_id, ' '), count(*) FROM observations GROUP BY 2
  UNION ALL SELECT 'period', trim(period, ' '), count(*) FROM observations GROUP BY 2
) AS cells (column_name, cell, row_count)
QUALIFY cell <> repaired
