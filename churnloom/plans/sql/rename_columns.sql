SELECT msno, max(transaction_date) AS last_transaction_date, count(transaction_date) AS trans_count,
       sum(actual_amount_paid)::BIGINT AS total_paid, sum(is_cancel)::BIGINT AS cancellations
FROM payments
GROUP BY msno
