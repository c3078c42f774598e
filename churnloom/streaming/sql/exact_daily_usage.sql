-- What stream_daily_usage gives, but with the active subscribers counted and not estimated.
SELECT log_date, count(*) AS row_count, sum(total_secs) AS total_secs, count(*) - count(total_secs) AS missing_secs,
       count(DISTINCT msno) AS active_subscribers
FROM clean_logs JOIN calendar ON packed = log_date
GROUP BY log_date
