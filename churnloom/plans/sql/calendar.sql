-- Every valid day, with its packed number.
SELECT year(day) * 10000 + month(day) * 100 + dayofmonth(day) AS packed, day
FROM (SELECT DATE '0001-01-01' + CAST(range AS INTEGER) AS day FROM range(DATE '9999-12-31' - DATE '0001-01-01' + 1))
