SELECT msno, is_churn, payment_plan_days_missing, actual_amount_paid_missing, num_unq_missing, total_secs_missing
FROM normalize_train
