SELECT msno, payment_plan_days, if(payment_plan_days = 30, 0, 1) AS other_plan FROM payments
