-- uses: clean_observations
SELECT file_id, count(DISTINCT line_no) AS line_count,
  count(DISTINCT line_no) FILTER (EXISTS (
    FROM clean_observations AS other
    WHERE other.series_id = line.series_id AND other.year = line.year AND other.period = line.period
      AND other.released_at > line.released_at AND other.landed_at < line.landed_at
  )) AS stale_lines,
  floor(max(epoch_us(landed_at) - epoch_us(released_at)) / 3600e6)::BIGINT AS delay_hours
FROM clean_observations AS line
GROUP BY file_id
