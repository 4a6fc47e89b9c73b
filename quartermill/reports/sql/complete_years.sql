-- uses: points
SELECT series_id, year, round(sum(value), 6) AS total
FROM points
GROUP BY ALL
HAVING count(*) = 4
