SELECT * FROM index_pages WHERE status < 400 AND body IS NOT NULL
