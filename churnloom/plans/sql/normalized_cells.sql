-- Every predictor value of the two encoded tables, normalized with the statistics of either.
SELECT side, fitted_on, row_no, msno, is_churn, column_name, is_scaled, bound,
       (is_scaled AND value IS NULL)::INT AS missing,
       CASE WHEN is_scaled THEN coalesce((value - mean) / stddev, 0) ELSE value END AS unclipped,
       CASE WHEN is_scaled THEN least(greatest(unclipped, -bound), bound) ELSE value END AS clipped
FROM encoded_cells JOIN encoded_statistics USING (column_name)
