-- uses: points
SELECT p.series_id, p.year, p.quarter, p.value, round(p.value - a.value, 6) AS quarter_change,
  100 * (p.value - d.value) / nullif(abs(d.value), 0) AS year_change_pct,
  round(p.value + a.value + b.value + c.value, 6) AS trailing_sum
FROM points AS p
LEFT JOIN points AS a ON a.series_id = p.series_id AND a.t = p.t - 1
LEFT JOIN points AS b ON b.series_id = p.series_id AND b.t = p.t - 2
LEFT JOIN points AS c ON c.series_id = p.series_id AND c.t = p.t - 3
LEFT JOIN points AS d ON d.series_id = p.series_id AND d.t = p.t - 4
