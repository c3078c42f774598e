SELECT payment.*, coalesce(day - DATE '2017-03-31', 0) AS days2texp
FROM dedup_by_key payment LEFT JOIN calendar ON packed = membership_expire_date
