SELECT msno, max(transaction_date) AS transaction_date, count(transaction_date) AS trans_count,
       least(count(transaction_date), 15) AS tcount, sum(actual_amount_paid)::BIGINT AS actual_amount_paid,
       sum(is_cancel)::BIGINT AS is_cancel, count(*) FILTER (is_new) AS new_rows
FROM all_payments
GROUP BY msno
