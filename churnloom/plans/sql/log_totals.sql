SELECT msno, num_25, num_50, num_985, num_unq, total_secs
FROM training_cohort LEFT JOIN usage_summary USING (msno)
