-- What feature_density approximates by binning.
SELECT column_name, point_no::INT AS point_no, (point_no - 35) / 10 AS x,
       avg(exp(-2 * ((point_no - 35) / 10 - clipped) ** 2)) / (0.5 * sqrt(2 * pi())) AS density
FROM (
    SELECT column_name, clipped, unnest(range(71)) AS point_no
    FROM normalized_cells
    WHERE side = 'train' AND fitted_on = 'train' AND is_scaled
)
GROUP BY column_name, point_no
