SELECT outcome, count(*) AS subscribers, min(segment) AS p_min, quantile_cont(segment, 0.25) AS p_q1,
       quantile_cont(segment, 0.5) AS p_median, avg(segment) AS p_mean, quantile_cont(segment, 0.75) AS p_q3,
       max(segment) AS p_max
FROM (SELECT segment, unnest(['all', if(is_churn = 1, 'churned', 'stayed')]) AS outcome FROM baseline_scores)
GROUP BY outcome
