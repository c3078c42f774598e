SELECT msno, payment_method_id, payment_plan_days,
       if(payment_method_id = 41, 1, 0) AS pmethod_41, 1 - pmethod_41 AS pmethod_oth,
       if(payment_plan_days = 30, 1, 0) AS plan_days_30, 1 - plan_days_30 AS plan_days_oth
FROM payments
