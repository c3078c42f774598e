-- All payments on each payer's greatest date number.
SELECT *
FROM payments
QUALIFY transaction_date IS NOT DISTINCT FROM max(transaction_date) OVER (PARTITION BY msno)
