SELECT msno, payment_method_id, if(payment_method_id = 41, 1, 0) AS by_method FROM payments
