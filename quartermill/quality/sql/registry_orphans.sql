-- uses: clean_observations, registry_lines
SELECT series_id, 'unregistered' AS problem, count(*) AS row_count
FROM clean_observations ANTI JOIN registry_lines USING (series_id)
GROUP BY series_id
UNION ALL
SELECT series_id, 'no_observations', count(*)
FROM registry_lines ANTI JOIN clean_observations USING (series_id)
WHERE series_id <> ''
GROUP BY series_id
