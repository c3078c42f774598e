WITH delivered AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM csv_scan_indexed
    QUALIFY row_number() OVER (PARTITION BY msno ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM members WHERE msno NOT IN (SELECT msno FROM delivered)
UNION ALL
SELECT *, if(msno IN (SELECT msno FROM members), 'updated', 'inserted') FROM delivered
