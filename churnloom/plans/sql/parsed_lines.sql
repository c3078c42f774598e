-- Every non-empty line after a header, with its key, its gender, its numbers and the reason to reject it, if any.
WITH bound AS (
    SELECT *, fields[list_position(header, 'msno')] AS msno, fields[list_position(header, 'gender')] AS gender,
           [fields[list_position(header, name)] FOR name IN CASE source_table
               WHEN 'member_csv' THEN ['bd', 'registered_via', 'registration_init_time']
               ELSE ['payment_method_id', 'payment_plan_days', 'plan_list_price', 'actual_amount_paid',
                     'is_auto_renew', 'transaction_date', 'membership_expire_date', 'is_cancel']
           END] AS texts
    FROM delivered_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT source_table, file_name, line_no, line_text, msno, gender,
       [TRY_CAST(split_part(text, '.', 1) AS BIGINT) FOR text IN texts] AS numbers,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN msno IS NULL THEN 'no_key'
            WHEN list_contains([regexp_full_match(text, '-?[0-9]{1,18}(\.0)?') FOR text IN texts], false)
                THEN 'bad_number'
       END AS reason
FROM bound
