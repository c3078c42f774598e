SELECT msno, is_churn, bd, gender, months_since_reg, days_since_last_trans, payment_plan_days, actual_amount_paid,
       lcount, num_985, num_unq, total_secs
FROM train_forest
