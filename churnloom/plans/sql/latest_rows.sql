SELECT * EXCLUDE (is_churn) FROM scoring_cohort LEFT JOIN newest_payments USING (msno)
