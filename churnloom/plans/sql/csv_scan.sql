SELECT file_name, line_no, msno, numbers[1] AS payment_method_id, numbers[2] AS payment_plan_days,
       numbers[3] AS plan_list_price, numbers[4] AS actual_amount_paid, numbers[5] AS is_auto_renew,
       numbers[6] AS transaction_date, numbers[7] AS membership_expire_date, numbers[8] AS is_cancel
FROM parsed_lines
WHERE source_table = 'payment_csv' AND reason IS NULL
