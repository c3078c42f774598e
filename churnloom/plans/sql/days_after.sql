SELECT msno, membership_expire_date, coalesce(day - DATE '2017-03-31', -1) AS days_after
FROM payments LEFT JOIN calendar ON packed = membership_expire_date
