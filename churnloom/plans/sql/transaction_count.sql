SELECT msno, is_churn, count(transaction_date) AS trans_count, least(count(transaction_date), 15) AS tcount,
       count(transaction_date) > 0 AS has_trans
FROM training_cohort LEFT JOIN payments USING (msno)
GROUP BY msno, is_churn
