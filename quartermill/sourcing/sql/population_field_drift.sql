-- uses: population_records
SELECT field.key AS field_name,
  CASE WHEN field.type = 'VARCHAR' THEN 'string'
    WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(field.type) END AS json_type,
  count(*) AS record_count, count(DISTINCT response_id) AS response_count,
  min(fetched_at) AS first_seen
FROM population_records, json_each(record) AS field
WHERE json_type(record) = 'OBJECT'
GROUP BY ALL
