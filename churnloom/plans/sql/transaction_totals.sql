SELECT msno, is_churn, sum(actual_amount_paid)::BIGINT AS actual_amount_paid, sum(is_cancel)::BIGINT AS is_cancel
FROM training_cohort LEFT JOIN payments USING (msno)
GROUP BY msno, is_churn
