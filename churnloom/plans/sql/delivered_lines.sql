-- Every delivered line with its own fields and those of its file's header; null where the quoting is broken.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END AS fields
    FROM (
        SELECT 'payment_csv' AS source_table, * FROM payment_csv UNION ALL SELECT 'member_csv', * FROM member_csv
    )
)
SELECT split.* EXCLUDE (fields), first.fields AS header,
       [CASE WHEN field NOT IN ('', 'NA', 'NaN', 'NULL') THEN field END FOR field IN split.fields] AS fields
FROM split
LEFT JOIN (SELECT * FROM split WHERE line_no = 1 AND line_text <> '') first USING (source_table, file_name)
