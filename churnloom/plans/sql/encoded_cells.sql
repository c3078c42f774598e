-- Every predictor value of the two encoded tables. Tied training rows are told apart by row_no.
SELECT side, row_no, msno, is_churn, column_name, value
FROM (
    SELECT 'train' AS side, row_number() OVER () AS row_no, msno, is_churn, COLUMNS(* EXCLUDE (msno, is_churn))::DOUBLE
    FROM train_encoded
    UNION ALL
    SELECT 'score', 0, msno, is_churn, COLUMNS(* EXCLUDE (msno, is_churn, reg_via_unk))::DOUBLE FROM score_encoded
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side, row_no, msno, is_churn))))
