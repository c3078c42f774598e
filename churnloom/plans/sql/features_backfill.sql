WITH days AS (
    SELECT unnest([DATE '2017-03-10', DATE '2017-03-17', DATE '2017-03-24', DATE '2017-03-31']) AS as_of
), paid AS (
    SELECT as_of, msno, as_of - day AS days_ago, payment_plan_days, actual_amount_paid
    FROM payments JOIN calendar ON packed = transaction_date JOIN days ON day <= as_of
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, msno
        ORDER BY day DESC, payment_plan_days DESC NULLS LAST, actual_amount_paid DESC NULLS LAST
    )
), used AS (
    SELECT as_of, msno, count(*) AS log_rows, sum(num_unq)::BIGINT AS num_unq, sum(total_secs) AS total_secs
    FROM clean_logs JOIN calendar ON packed = log_date JOIN days ON day <= as_of
    GROUP BY as_of, msno
)
SELECT as_of, msno, bd, coalesce(days_ago, 0) AS days_since_last_trans, payment_plan_days, actual_amount_paid,
       least(coalesce(log_rows, 0), 25) AS lcount, num_unq, total_secs
FROM (SELECT msno, unnest((SELECT list(as_of) FROM days)) AS as_of FROM scoring_cohort)
JOIN profile_features USING (msno)
LEFT JOIN paid USING (as_of, msno)
LEFT JOIN used USING (as_of, msno)
