SELECT * FROM usage_summary WHERE msno IN (SELECT msno FROM scoring_cohort)
