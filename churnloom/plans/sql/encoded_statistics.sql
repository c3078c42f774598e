-- The statistics of each predictor in each of the two encoded tables.
SELECT side AS fitted_on, column_name, avg(value) AS mean, stddev_samp(value) AS stddev,
       avg((value IS NULL)::INT) AS null_share,
       count(DISTINCT value) + max((value IS NULL)::INT) > 2 AND max(value) > 1 AS is_scaled,
       CASE WHEN is_scaled THEN 2 * sqrt((count(value) - 1) / (count(*) - 1)) END AS bound
FROM encoded_cells
GROUP BY side, column_name
