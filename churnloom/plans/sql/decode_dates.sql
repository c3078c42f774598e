SELECT msno, transaction_date, coalesce(paid.day, DATE '2017-03-31') AS tdate,
       membership_expire_date, coalesce(expires.day, DATE '2017-03-31') AS texpdate
FROM payments
LEFT JOIN calendar paid ON paid.packed = transaction_date
LEFT JOIN calendar expires ON expires.packed = membership_expire_date
