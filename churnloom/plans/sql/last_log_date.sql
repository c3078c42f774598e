SELECT msno, log_date, coalesce(day, DATE '2017-03-31') AS last_udate,
       DATE '2017-03-31' - last_udate AS days_since_last_log
FROM training_cohort
LEFT JOIN usage_summary USING (msno)
LEFT JOIN calendar ON packed = log_date
