SELECT msno, trans_count, if(trans_count > 15, 15, coalesce(trans_count, -1)) AS tcount
FROM members LEFT JOIN rename_columns USING (msno)
