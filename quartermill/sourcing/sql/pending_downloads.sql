-- uses: visits, listed_file_links
SELECT wanted.page_id, file_url, count(download_id) AS attempts,
  last(status ORDER BY fetched_at, download_id) AS last_status
FROM (
  SELECT DISTINCT page_id, file_url
  FROM listed_file_links
  WHERE page_id IN (SELECT last(page_id ORDER BY fetched_at, page_id) FROM visits GROUP BY url)
) AS wanted
LEFT JOIN downloads ON url = file_url
GROUP BY wanted.page_id, file_url
HAVING count(*) FILTER (status = 200) = 0
