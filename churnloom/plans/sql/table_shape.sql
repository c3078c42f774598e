SELECT 'train_forest' AS table_name, count(*) AS row_count, count(DISTINCT msno) AS subscribers, 20 AS column_count,
       'msno,is_churn,bd,gender,months_since_reg,registered_via,days_since_last_trans,payment_plan_days,'
       || 'is_auto_renew,is_cancel,actual_amount_paid,payment_method_id,texpdate,days2texp,lcount,'
       || 'num_25,num_50,num_985,num_unq,total_secs' AS column_names
FROM train_forest
UNION ALL
SELECT 'train_encoded', count(*), count(DISTINCT msno), 13,
       'msno,is_churn,bd,gen_male,gen_female,gen_unk,months_since_reg,'
       || 'days_since_last_trans,payment_plan_days,actual_amount_paid,lcount,num_unq,total_secs'
FROM train_encoded
UNION ALL
SELECT 'score_encoded', count(*), count(DISTINCT msno), 14,
       'msno,is_churn,bd,gen_male,gen_female,gen_unk,months_since_reg,reg_via_unk,'
       || 'days_since_last_trans,payment_plan_days,actual_amount_paid,lcount,num_unq,total_secs'
FROM score_encoded
UNION ALL
SELECT 'score_minimal', count(*), count(DISTINCT msno), 8,
       'msno,bd,days_since_last_trans,payment_plan_days,actual_amount_paid,lcount,num_unq,total_secs'
FROM score_minimal
