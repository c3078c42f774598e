SELECT msno, max(log_date) AS log_date, count(log_date) AS ulogs_count, least(count(log_date), 25) AS lcount,
       sum(num_25)::BIGINT AS num_25, sum(num_50)::BIGINT AS num_50, sum(num_985)::BIGINT AS num_985,
       sum(num_unq)::BIGINT AS num_unq, sum(total_secs) AS total_secs, count(record_id) AS late_records
FROM (SELECT * FROM clean_logs UNION ALL BY NAME SELECT * FROM late_records)
GROUP BY msno
