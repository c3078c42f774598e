SELECT msno, is_churn, bd, gender, months_since_reg, registered_via, days_since_last_trans, payment_plan_days,
       is_auto_renew, is_cancel, actual_amount_paid, payment_method_id, texpdate, days2texp, lcount,
       num_25, num_50, num_985, num_unq, total_secs
FROM join_features
