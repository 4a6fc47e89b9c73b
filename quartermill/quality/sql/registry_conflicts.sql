-- uses: registry_lines
SELECT series_id, column_name, cell, count(*) AS line_count,
  count(*) OVER (PARTITION BY series_id, column_name) AS variant_count
FROM (
  UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM registry_lines WHERE series_id <> '')
  ON COLUMNS(* EXCLUDE series_id) INTO NAME column_name VALUE cell
)
GROUP BY series_id, column_name, cell
QUALIFY variant_count > 1
