SELECT cohort.msno, is_churn, logs.msno IS NOT NULL AS has_log, logs.* EXCLUDE (msno)
FROM training_cohort cohort LEFT JOIN clean_logs logs ON logs.msno = cohort.msno
