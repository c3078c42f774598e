SELECT msno, bd, gen_male, gen_female, gen_unk, months_since_reg, reg_via_unk, days_since_last_trans,
       payment_plan_days, actual_amount_paid, lcount, num_unq, total_secs,
       payment_plan_days_missing, actual_amount_paid_missing, num_unq_missing, total_secs_missing
FROM normalized_rows JOIN (SELECT msno, reg_via_unk FROM score_encoded) USING (msno)
WHERE side = 'score' AND fitted_on = 'score' AND is_clipped
