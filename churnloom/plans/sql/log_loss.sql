SELECT scorer, count(*) AS subscribers, -avg(is_churn * ln(p) + (1 - is_churn) * ln(1 - p)) AS log_loss
FROM (
    SELECT is_churn, unnest(['zero', 'overall', 'segment']) AS scorer,
           least(greatest(unnest([0, overall, segment]), 1e-15), 1 - 1e-15) AS p
    FROM baseline_scores
)
GROUP BY scorer
