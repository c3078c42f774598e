SELECT msno, is_churn, bd, gen_male, gen_female, gen_unk, months_since_reg, reg_via_unk,
       coalesce(DATE '2017-03-31' - day, 0) AS days_since_last_trans, payment_plan_days, actual_amount_paid,
       coalesce(lcount, 0) AS lcount, num_unq, total_secs
FROM scoring_cohort
JOIN profile_features USING (msno)
LEFT JOIN dedup_by_key USING (msno)
LEFT JOIN usage_summary USING (msno)
LEFT JOIN calendar ON packed = transaction_date
