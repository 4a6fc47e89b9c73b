-- uses: complete_years
SELECT series_id, years[1] AS best_year, totals[1] AS summed_value, years[2] AS runner_up_year,
  round(totals[1] - totals[2], 6) AS lead_value, len(years) AS complete_years
FROM (
  SELECT series_id, list(year ORDER BY total DESC, year) AS years,
    list(total ORDER BY total DESC) AS totals
  FROM complete_years
  GROUP BY series_id
)
