-- uses: quarters_wide
SELECT series_id, year, annual_average AS annual_value,
  round((q1 + q2 + q3 + q4) / 4, 6) AS quarter_mean,
  round(annual_value - quarter_mean, 6) AS difference
FROM quarters_wide
WHERE isfinite(difference) AND abs(difference) > 0.05
