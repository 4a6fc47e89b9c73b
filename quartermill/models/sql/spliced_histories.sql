-- uses: points, republished_series_groups
SELECT group_id, year, quarter, value, series_id AS source_series_id,
  count(*) OVER same_quarter AS source_count,
  min(value) OVER same_quarter = max(value) OVER same_quarter AS sources_agree
FROM (
  SELECT *, max(t) OVER (PARTITION BY series_id) AS ends_at
  FROM points JOIN republished_series_groups USING (series_id)
)
WINDOW same_quarter AS (PARTITION BY group_id, t)
QUALIFY row_number() OVER (same_quarter ORDER BY ends_at DESC, series_id DESC) = 1
