SELECT msno, log_date, day AS udate, coalesce(DATE '2017-03-31' - day, -1) AS days_before
FROM user_logs LEFT JOIN calendar ON packed = log_date
