-- Every element of the array "data" in every accepted response.
SELECT response_id, fetched_at,
  generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record
FROM (
  SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS records
  FROM population_responses
  WHERE status < 400
)
