SELECT msno, count(log_date) AS ulogs_count, least(count(log_date), 25) AS lcount
FROM training_cohort LEFT JOIN user_logs USING (msno)
GROUP BY msno
