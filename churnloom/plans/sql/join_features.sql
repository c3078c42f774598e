SELECT msno, is_churn, bd, gender, registered_via, registration_init_time,
       log_date, ulogs_count, num_25, num_50, num_985, num_unq, total_secs,
       payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, transaction_date,
       membership_expire_date, is_cancel,
       gen_male, gen_female, gen_unk, reg_via_3, reg_via_4, reg_via_7, reg_via_9, reg_via_13, reg_via_unk,
       regdate, days_since_reg, months_since_reg, coalesce(lcount, 0) AS lcount,
       last_tdate, days_since_last_trans, texpdate, days2texp, pmethod_41, pmethod_oth, plan_days_30, plan_days_oth
FROM latest_transaction_features
JOIN profile_features USING (msno)
LEFT JOIN usage_summary USING (msno)
