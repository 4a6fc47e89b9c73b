-- uses: values_per_capita
SELECT series_id, count(*) AS year_count,
  CASE WHEN count(DISTINCT q1_value) = 1 OR count(DISTINCT population) = 1 THEN NULL
    WHEN abs(corr(q1_value, population)) <= 1e-9 THEN 0
    ELSE corr(q1_value, population) END AS correlation
FROM values_per_capita
WHERE isfinite(q1_value) AND population IS NOT NULL
GROUP BY series_id
HAVING count(*) >= 3
