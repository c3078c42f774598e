SELECT msno, log_date,
       (COLUMNS('^(num|total)_') - avg(COLUMNS('^(num|total)_')) OVER ())
       / nullif(stddev_samp(COLUMNS('^(num|total)_')) OVER (), 0)
FROM clean_logs
