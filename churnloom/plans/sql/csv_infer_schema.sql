WITH names AS (
    SELECT source_table, file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name
    FROM delivered_lines
    WHERE line_no = 1
), cells AS (
    SELECT source_table, file_name, line_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM delivered_lines
    WHERE line_no <> 1 AND line_text <> '' AND len(fields) = len(header)
)
SELECT source_table, file_name, column_no::INT AS column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(text) AS value_count, count(line_no) - count(text) AS null_count
FROM names LEFT JOIN cells USING (source_table, file_name, column_no)
GROUP BY source_table, file_name, column_no, column_name
