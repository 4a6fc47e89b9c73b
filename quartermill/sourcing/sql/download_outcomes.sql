SELECT p.page_id, p.url,
  count(download_id) FILTER (d.status = 200) AS saved,
  count(download_id) FILTER (d.status <> 200) AS failed,
  count(download_id) FILTER (d.status IS NULL) AS skipped,
  coalesce(sum(strlen(d.body)) FILTER (d.status = 200), 0)::BIGINT AS saved_bytes
FROM index_pages AS p LEFT JOIN downloads AS d ON d.page_id = p.page_id
GROUP BY p.page_id, p.url
