-- uses: visits, listed_file_links
SELECT file_url, max(visits.fetched_at) AS last_listed_at,
  max(downloads.fetched_at) AS last_delivered_at
FROM listed_file_links
JOIN visits USING (page_id)
JOIN downloads ON downloads.url = file_url AND downloads.status = 200
WHERE file_url NOT IN (
  SELECT file_url
  FROM listed_file_links
  WHERE page_id IN (SELECT last(page_id ORDER BY fetched_at, page_id) FROM visits GROUP BY url)
)
GROUP BY file_url
