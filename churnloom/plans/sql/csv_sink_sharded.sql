SELECT * FROM clean_logs
