SELECT * REPLACE (nullif(msno, '') AS msno, nullif(gender, '') AS gender)
FROM training_cohort LEFT JOIN members USING (msno)
