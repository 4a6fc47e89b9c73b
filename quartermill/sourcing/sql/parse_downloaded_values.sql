-- uses: downloaded_lines
SELECT * EXCLUDE (fetched_at, line_no) FROM downloaded_lines
