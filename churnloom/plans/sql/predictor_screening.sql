SELECT predictor, stddev_pop(value) AS stddev,
       CASE WHEN min(value) < max(value) AND min(is_churn) < max(is_churn) THEN corr(value, is_churn)
       END AS correlation,
       CASE WHEN min(value) < max(value) THEN abs(covar_pop(value, is_churn)) / stddev ELSE 0 END AS entry_penalty
FROM (
    SELECT is_churn, COLUMNS(* EXCLUDE (msno, is_churn))::DOUBLE
    FROM normalize_train
    WHERE is_churn IN (0, 1) AND COLUMNS(*) IS NOT NULL
)
UNPIVOT (value FOR predictor IN (COLUMNS(* EXCLUDE (is_churn))))
GROUP BY predictor
