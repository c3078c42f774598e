SELECT msno, log_date, coalesce(COLUMNS('^(num|total)_'), 0) FROM standardize
