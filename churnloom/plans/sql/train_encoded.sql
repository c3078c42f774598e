SELECT msno, is_churn, bd, gen_male, gen_female, gen_unk, months_since_reg, days_since_last_trans,
       payment_plan_days, actual_amount_paid, lcount, num_unq, total_secs
FROM join_features
