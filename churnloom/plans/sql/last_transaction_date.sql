SELECT DISTINCT msno, is_churn, transaction_date, last_tdate, days_since_last_trans
FROM latest_transaction_features
