-- uses: points
WITH RECURSIVE stretches AS (
  SELECT series_id, since, list(value + 0 ORDER BY t) AS stretch
  FROM (SELECT *, unnest([year, year - 1::BIGINT]) AS since FROM points)
  GROUP BY series_id, since
  HAVING count(*) = 8 AND min(value) < max(value)
), links AS (
  SELECT DISTINCT a.series_id, b.series_id AS other_id
  FROM stretches AS a JOIN stretches AS b USING (since, stretch)
  WHERE a.series_id <> b.series_id
), reached (series_id, other_id) AS (
  FROM links
  UNION
  SELECT reached.series_id, links.other_id
  FROM reached JOIN links ON links.series_id = reached.other_id
)
SELECT series_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY series_id
