SELECT msno, log_date,
       CASE WHEN COLUMNS('^(num|total)_') IS NOT NULL THEN least(
           greatest(
               COLUMNS('^(num|total)_'),
               avg(COLUMNS('^(num|total)_')) OVER () - 2 * stddev_samp(COLUMNS('^(num|total)_')) OVER ()
           ),
           avg(COLUMNS('^(num|total)_')) OVER () + 2 * stddev_samp(COLUMNS('^(num|total)_')) OVER ()
       ) END
FROM clean_logs
