SELECT msno, is_churn, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       transaction_date, membership_expire_date, is_cancel,
       coalesce(paid.day, DATE '2017-03-31') AS last_tdate, DATE '2017-03-31' - last_tdate AS days_since_last_trans,
       coalesce(expires.day, DATE '2017-03-31') AS texpdate, texpdate - DATE '2017-03-31' AS days2texp,
       (payment_method_id IS NOT DISTINCT FROM 41)::INT AS pmethod_41, 1 - pmethod_41 AS pmethod_oth,
       (payment_plan_days IS NOT DISTINCT FROM 30)::INT AS plan_days_30, 1 - plan_days_30 AS plan_days_oth
FROM training_cohort
LEFT JOIN newest_payments USING (msno)
LEFT JOIN calendar paid ON paid.packed = transaction_date
LEFT JOIN calendar expires ON expires.packed = membership_expire_date
