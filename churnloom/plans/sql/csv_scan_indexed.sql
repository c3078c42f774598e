SELECT file_name, line_no, msno, numbers[1] AS bd, gender, numbers[2] AS registered_via,
       numbers[3] AS registration_init_time
FROM parsed_lines
WHERE source_table = 'member_csv' AND reason IS NULL
