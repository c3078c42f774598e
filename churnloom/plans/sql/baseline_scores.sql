-- Every labelled subscriber with the probabilities of the overall and the segment baseline.
SELECT is_churn, avg(is_churn) OVER () AS overall, avg(is_churn) OVER (PARTITION BY registered_via, lcount) AS segment
FROM training_cohort JOIN log_count USING (msno) LEFT JOIN members USING (msno)
WHERE is_churn IN (0, 1)
