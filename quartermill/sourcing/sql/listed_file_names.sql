-- uses: visits
SELECT page_id, file_name,
  row_number() OVER (PARTITION BY page_id ORDER BY file_name)::INTEGER AS name_no,
  url || file_name AS file_url
FROM (
  SELECT DISTINCT page_id, url, unnest(if(len(links) > 0, links, tokens)) AS file_name
  FROM (
    SELECT page_id, url,
      regexp_extract_all(body, 'href="([^"?/][^"]*)"', 1) AS links,
      regexp_extract_all(body, '(?:^|[^\pL\pN_])(pr\.[^\s\pZ]+)', 1) AS tokens
    FROM visits
  )
)
