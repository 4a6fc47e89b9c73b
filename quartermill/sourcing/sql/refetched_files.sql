SELECT url, count(*) AS delivery_count, count(*) FILTER (NOT is_repeat) AS version_count,
  sum(strlen(content) * is_repeat::INTEGER)::BIGINT AS repeated_bytes
FROM (
  SELECT url, coalesce(body, '') AS content,
    row_number() OVER (PARTITION BY url, coalesce(body, '')) > 1 AS is_repeat
  FROM downloads
  WHERE status = 200
)
GROUP BY url
HAVING count(*) > 1
