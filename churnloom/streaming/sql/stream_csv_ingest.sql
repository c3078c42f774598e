SELECT file_name, count(accepted.msno) AS accepted_lines, count(reason) AS rejected_lines,
       count(*) FILTER (line_no <> 1 AND lines.line_text = '') AS empty_lines,
       coalesce(sum(actual_amount_paid), 0)::BIGINT AS amount_paid
FROM payment_csv lines
LEFT JOIN csv_scan accepted USING (file_name, line_no)
LEFT JOIN (SELECT * FROM csv_rejects WHERE source_table = 'payment_csv') USING (file_name, line_no)
GROUP BY file_name
