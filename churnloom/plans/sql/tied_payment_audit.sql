SELECT msno, is_churn, transaction_date, count(*) AS tied_rows, count(DISTINCT payment) AS distinct_rows,
       min(actual_amount_paid) AS min_paid, max(actual_amount_paid) AS max_paid,
       count(*) FILTER (is_cancel = 1) AS cancel_rows
FROM training_cohort JOIN newest_payments payment USING (msno)
GROUP BY msno, is_churn, transaction_date
HAVING count(*) > 1
