-- The normalized cells put back into rows, once with clipping and once without.
SELECT side, fitted_on, is_clipped, msno, is_churn,
       max(value) FILTER (column_name = 'bd') AS bd,
       (max(value) FILTER (column_name = 'gen_male'))::INT AS gen_male,
       (max(value) FILTER (column_name = 'gen_female'))::INT AS gen_female,
       (max(value) FILTER (column_name = 'gen_unk'))::INT AS gen_unk,
       max(value) FILTER (column_name = 'months_since_reg') AS months_since_reg,
       max(value) FILTER (column_name = 'days_since_last_trans') AS days_since_last_trans,
       max(value) FILTER (column_name = 'payment_plan_days') AS payment_plan_days,
       max(value) FILTER (column_name = 'actual_amount_paid') AS actual_amount_paid,
       max(value) FILTER (column_name = 'lcount') AS lcount,
       max(value) FILTER (column_name = 'num_unq') AS num_unq,
       max(value) FILTER (column_name = 'total_secs') AS total_secs,
       max(missing) FILTER (column_name = 'payment_plan_days') AS payment_plan_days_missing,
       max(missing) FILTER (column_name = 'actual_amount_paid') AS actual_amount_paid_missing,
       max(missing) FILTER (column_name = 'num_unq') AS num_unq_missing,
       max(missing) FILTER (column_name = 'total_secs') AS total_secs_missing
FROM (SELECT *, unnest([true, false]) AS is_clipped, unnest([clipped, unclipped]) AS value FROM normalized_cells)
GROUP BY side, fitted_on, is_clipped, row_no, msno, is_churn
