-- The profile features of everyone in either cohort.
SELECT msno, least(greatest(coalesce(bd, 25), 18), 70) AS bd, gender, registered_via, registration_init_time,
       (gender IS NOT DISTINCT FROM 'male')::INT AS gen_male,
       (gender IS NOT DISTINCT FROM 'female')::INT AS gen_female,
       1 - gen_male - gen_female AS gen_unk,
       (registered_via IS NOT DISTINCT FROM 3)::INT AS reg_via_3,
       (registered_via IS NOT DISTINCT FROM 4)::INT AS reg_via_4,
       (registered_via IS NOT DISTINCT FROM 7)::INT AS reg_via_7,
       (registered_via IS NOT DISTINCT FROM 9)::INT AS reg_via_9,
       (registered_via IS NOT DISTINCT FROM 13)::INT AS reg_via_13,
       1 - reg_via_3 - reg_via_4 - reg_via_7 - reg_via_9 - reg_via_13 AS reg_via_unk,
       coalesce(day, DATE '2017-03-31') AS regdate,
       DATE '2017-03-31' - regdate AS days_since_reg,
       floor(days_since_reg / 30)::BIGINT AS months_since_reg
FROM (SELECT msno FROM training_cohort UNION SELECT msno FROM scoring_cohort)
LEFT JOIN members USING (msno)
LEFT JOIN calendar ON packed = registration_init_time
