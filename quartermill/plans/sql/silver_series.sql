-- uses: described_series
SELECT * FROM described_series WHERE series_id <> ''
