SELECT column_name, train.mean AS train_mean, train.stddev AS train_stddev, train.null_share AS train_null_share,
       score.mean AS score_mean, score.stddev AS score_stddev, score.null_share AS score_null_share,
       (score.mean - train.mean) / nullif(train.stddev, 0) AS mean_shift
FROM (SELECT * FROM encoded_statistics WHERE fitted_on = 'train') train
FULL JOIN (SELECT * FROM encoded_statistics WHERE fitted_on = 'score') score USING (column_name)
