-- uses: typed_observations
SELECT * FROM typed_observations WHERE series_id <> '' AND year IS NOT NULL AND period <> ''
