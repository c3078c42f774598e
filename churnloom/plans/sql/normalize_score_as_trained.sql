SELECT * EXCLUDE (side, fitted_on, is_clipped, is_churn)
FROM normalized_rows
WHERE side = 'score' AND fitted_on = 'train' AND is_clipped
