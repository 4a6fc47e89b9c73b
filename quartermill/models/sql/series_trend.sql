-- uses: points
SELECT series_id, point_count, if(abs(slope) <= 1e-9, 0, slope) AS slope_per_year,
  if(abs(fitted) <= 1e-9, 0, fitted) AS fitted_last, if(r2 <= 1e-9, 0, r2) AS r_squared
FROM (
  SELECT series_id, count(*) AS point_count, regr_slope(value, t / 4) AS slope,
    avg(value) + slope * (max(t / 4) - avg(t / 4)) AS fitted,
    if(min(value) < max(value), pow(corr(value, t), 2), NULL) AS r2
  FROM points
  GROUP BY series_id
)
WHERE point_count >= 8
