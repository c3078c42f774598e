SELECT msno, bd, days_since_last_trans, payment_plan_days, actual_amount_paid, lcount, num_unq, total_secs
FROM score_encoded
