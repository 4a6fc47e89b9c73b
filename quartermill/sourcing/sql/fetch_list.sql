-- uses: visits, listed_file_links, listed_file_names
SELECT wanted.page_id, file_url, found_by, count(download_id) AS attempts,
  last(status ORDER BY fetched_at, download_id) AS last_status
FROM (
  SELECT page_id, file_url, 'anchor' AS found_by FROM listed_file_links
  UNION
  SELECT page_id, file_url, if(regexp_matches(body, 'href="[^"?/][^"]*"'), 'relative', 'text')
  FROM listed_file_names JOIN visits USING (page_id)
  WHERE page_id NOT IN (SELECT page_id FROM listed_file_links)
) AS wanted
LEFT JOIN downloads ON url = file_url
WHERE wanted.page_id IN (SELECT last(page_id ORDER BY fetched_at, page_id) FROM visits GROUP BY url)
GROUP BY wanted.page_id, file_url, found_by
HAVING count(*) FILTER (status = 200) = 0
