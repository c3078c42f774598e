SELECT column_name, bound, min(clipped) AS min_value, max(clipped) AS max_value,
       CASE WHEN abs(avg(clipped)) <= 1e-9 THEN 0 ELSE avg(clipped) END AS mean,
       count(*) FILTER (unclipped < -bound) AS clipped_low, count(*) FILTER (unclipped > bound) AS clipped_high
FROM normalized_cells
WHERE side = 'train' AND fitted_on = 'train' AND is_scaled
GROUP BY column_name, bound
