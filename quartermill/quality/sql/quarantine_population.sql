-- uses: typed_population
SELECT response_id, record_no, nation, year, population,
  concat_ws(',',
    if(year IS NOT NULL, NULL, 'valid_year'), if(population > 0, NULL, 'valid_population')
  ) AS broken_rules
FROM typed_population
WHERE broken_rules <> ''
