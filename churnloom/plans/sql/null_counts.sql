SELECT column_name, count(*) - count(text) AS null_count, count(*) AS row_count FROM wide_cells GROUP BY column_name
