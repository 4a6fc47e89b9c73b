-- uses: visits
SELECT page_id, link_no, link_path, string_split(link_path, '/')[-1] AS file_name,
  array_to_string(string_split(url, '/')[1:3], '/') || link_path AS file_url
FROM (
  SELECT page_id, url, generate_subscripts(links, 1)::INTEGER AS link_no, unnest(links) AS link_path
  FROM (
    SELECT page_id, url, [
      link FOR link IN regexp_extract_all(body, '<a href="([^"]+)">', 1, 'i')
      IF contains(link, '/pr/pr.')
    ] AS links
    FROM visits
  )
)
