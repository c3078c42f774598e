SELECT msno, msno IN (SELECT msno FROM members) AS has_profile,
       coalesce(trans_count, 0) AS trans_count, DATE '2017-03-31' - paid.day AS days_since_last_trans,
       coalesce(total_paid, 0) AS total_paid, coalesce(cancellations, 0) AS cancellations,
       coalesce(ulogs_count, 0) AS ulogs_count, DATE '2017-03-31' - used.day AS days_since_last_log,
       coalesce(num_unq, 0) AS num_unq, coalesce(total_secs, 0) AS total_secs
FROM (SELECT msno FROM members UNION SELECT msno FROM payments UNION SELECT msno FROM user_logs)
LEFT JOIN rename_columns USING (msno)
LEFT JOIN usage_summary USING (msno)
LEFT JOIN calendar paid ON paid.packed = last_transaction_date
LEFT JOIN calendar used ON used.packed = log_date
