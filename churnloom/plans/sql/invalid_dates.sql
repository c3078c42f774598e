SELECT table_name, column_name, msno, bad_value, count(*) AS row_count
FROM (
    SELECT 'members' AS table_name, 'registration_init_time' AS column_name, msno, registration_init_time AS bad_value
    FROM members
    UNION ALL SELECT 'payments', 'transaction_date', msno, transaction_date FROM payments
    UNION ALL SELECT 'payments', 'membership_expire_date', msno, membership_expire_date FROM payments
    UNION ALL SELECT 'user_logs', 'log_date', msno, log_date FROM user_logs
)
WHERE bad_value NOT IN (SELECT packed FROM calendar)
GROUP BY ALL
