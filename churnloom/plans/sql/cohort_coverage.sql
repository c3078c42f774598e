WITH cohorts AS (
    SELECT 'training_cohort' AS cohort, msno FROM training_cohort
    UNION ALL SELECT 'scoring_cohort', msno FROM scoring_cohort
), sources AS (
    SELECT 'members' AS source_table, msno, count(*) AS n FROM members GROUP BY msno
    UNION ALL SELECT 'payments', msno, count(*) FROM payments GROUP BY msno
    UNION ALL SELECT 'user_logs', msno, count(*) FROM user_logs GROUP BY msno
)
SELECT cohort, source_table,
       count(n) FILTER (inside) AS matched_subscribers, count(*) FILTER (n IS NULL) AS unmatched_subscribers,
       coalesce(sum(n) FILTER (inside), 0)::BIGINT AS rows_used,
       coalesce(sum(n) FILTER (inside IS NULL), 0)::BIGINT AS rows_outside,
       count(*) FILTER (inside IS NULL) AS keys_outside
FROM (SELECT *, true AS inside, unnest(['members', 'payments', 'user_logs']) AS source_table FROM cohorts)
FULL JOIN (SELECT *, unnest(['training_cohort', 'scoring_cohort']) AS cohort FROM sources)
    USING (cohort, source_table, msno)
GROUP BY cohort, source_table
