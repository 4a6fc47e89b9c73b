SELECT trim(nullif(COLUMNS(*), ''), ' ') FROM series_registry
