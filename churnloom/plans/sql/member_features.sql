SELECT * FROM training_cohort JOIN profile_features USING (msno)
