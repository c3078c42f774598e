SELECT * REPLACE (
    coalesce(payment_plan_days, -1) AS payment_plan_days, coalesce(is_auto_renew, -1) AS is_auto_renew,
    coalesce(is_cancel, -1) AS is_cancel, coalesce(actual_amount_paid, -1) AS actual_amount_paid,
    coalesce(payment_method_id, -1) AS payment_method_id, coalesce(num_25, -1) AS num_25,
    coalesce(num_50, -1) AS num_50, coalesce(num_985, -1) AS num_985, coalesce(num_unq, -1) AS num_unq,
    coalesce(total_secs, -1) AS total_secs
)
FROM train_forest
