SELECT column_name, coalesce(text, 'missing') AS level, count(DISTINCT subscriber) AS subscribers,
       count(DISTINCT subscriber) FILTER (outcome = 1) AS churned, churned / subscribers AS churn_rate
FROM wide_cells
WHERE outcome IN (0, 1) AND column_name IN (
    'bd', 'registered_via', 'payment_plan_days', 'is_auto_renew', 'is_cancel', 'payment_method_id', 'lcount'
)
GROUP BY column_name, text
