-- Every value of the wide training table, as text.
SELECT subscriber, outcome, column_name, text
FROM (SELECT msno AS subscriber, is_churn AS outcome, COLUMNS(*)::VARCHAR FROM train_forest)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (subscriber, outcome))))
