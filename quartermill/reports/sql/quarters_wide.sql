-- uses: latest_observations
SELECT series_id, year,
  max(value) FILTER (period = 'Q01') AS q1, max(value) FILTER (period = 'Q02') AS q2,
  max(value) FILTER (period = 'Q03') AS q3, max(value) FILTER (period = 'Q04') AS q4,
  max(value) FILTER (period = 'Q05') AS annual_average
FROM latest_observations
WHERE period SIMILAR TO 'Q0[1-5]'
GROUP BY series_id, year
