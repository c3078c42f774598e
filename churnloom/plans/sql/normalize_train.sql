SELECT * EXCLUDE (side, fitted_on, is_clipped)
FROM normalized_rows
WHERE side = 'train' AND fitted_on = 'train' AND is_clipped
