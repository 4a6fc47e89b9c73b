-- uses: typed_population
SELECT year, nation, population FROM typed_population WHERE year IS NOT NULL AND population > 0
