-- uses: visits, listed_file_links
SELECT visit.page_id, url, fetched_at, file_name,
  if(bool_or(link.page_id = visit.page_id), 'added', 'removed') AS change_kind
FROM (
  SELECT page_id, url, fetched_at, unnest([page_id, previous_id]) AS compared_id
  FROM (
    SELECT *, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_id
    FROM visits
  )
) AS visit
JOIN listed_file_links AS link ON link.page_id = compared_id
GROUP BY visit.page_id, url, fetched_at, file_name
HAVING count(DISTINCT compared_id) = 1
