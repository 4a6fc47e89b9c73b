-- uses: typed_population
SELECT nation, count(*) AS record_count,
  first(nation) OVER (
    PARTITION BY lower(trim(nation, ' ' || chr(9) || chr(160))) ORDER BY count(*) DESC, nation
  ) AS usual_name
FROM typed_population
WHERE nation IS NOT NULL AND year IS NOT NULL AND population > 0
GROUP BY nation
QUALIFY nation <> usual_name
