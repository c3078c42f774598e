SELECT msno, msno IN (SELECT msno FROM payments WHERE transaction_date IS NOT NULL) AS has_trans,
       msno IN (SELECT msno FROM user_logs WHERE log_date IS NOT NULL) AS has_logs
FROM members
