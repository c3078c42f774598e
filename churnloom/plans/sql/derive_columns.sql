SELECT msno, transaction_date, paid.day AS tdate,
       coalesce(DATE '2017-03-31' - paid.day, -1) AS days_before,
       coalesce(floor((DATE '2017-03-31' - paid.day) / 30), -1)::BIGINT AS months_before,
       coalesce(expires.day - DATE '2017-03-31', -1) AS days_after,
       if(payment_plan_days > 30, 30, coalesce(payment_plan_days, -1)) AS plan_days_capped,
       (payment_method_id IS NOT DISTINCT FROM 41)::INT AS pmethod_41, 1 - pmethod_41 AS pmethod_oth
FROM payments
LEFT JOIN calendar paid ON paid.packed = transaction_date
LEFT JOIN calendar expires ON expires.packed = membership_expire_date
