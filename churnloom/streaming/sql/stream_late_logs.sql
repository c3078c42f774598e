SELECT record_id, received_at::DATE AS received_on, msno, log_date, num_25, num_50, num_985, num_unq, total_secs,
       received_on - day AS days_late
FROM late_records LEFT JOIN calendar ON packed = log_date
