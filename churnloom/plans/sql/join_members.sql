SELECT * EXCLUDE (is_churn) FROM scoring_cohort LEFT JOIN members USING (msno)
