WITH sizes AS (
    SELECT 'training_cohort' AS table_name, msno, count(*) AS n, count(DISTINCT t) AS different
    FROM training_cohort t GROUP BY msno
    UNION ALL SELECT 'scoring_cohort', msno, count(*), count(DISTINCT t) FROM scoring_cohort t GROUP BY msno
    UNION ALL SELECT 'members', msno, count(*), count(DISTINCT t) FROM members t GROUP BY msno
    UNION ALL SELECT 'payments', msno, count(*), count(DISTINCT t) FROM payments t GROUP BY msno
    UNION ALL SELECT 'user_logs', msno, count(*), count(DISTINCT t) FROM user_logs t GROUP BY msno
    UNION ALL SELECT unnest(['training_cohort', 'scoring_cohort', 'members', 'payments', 'user_logs']), NULL, 0, 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, (sum(n) FILTER (msno IS NULL))::BIGINT AS null_keys,
       count(msno) AS distinct_keys, count(msno) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (msno IS NOT NULL), 0) AS max_rows_per_key,
       sum(n - different)::BIGINT AS duplicate_rows,
       null_keys = 0 AND (repeated_keys = 0 OR table_name IN ('payments', 'user_logs')) AS passes
FROM sizes
GROUP BY table_name
