SELECT msno, is_churn::DOUBLE AS label, bd::DOUBLE AS bd, (dense_rank() OVER (ORDER BY gender))::DOUBLE AS gender_level,
       COLUMNS(* EXCLUDE (msno, is_churn, bd, gender))::DOUBLE
FROM complete_cases
