SELECT msno, gender, CASE lower(gender) WHEN 'female' THEN -1 WHEN 'male' THEN 1 ELSE 0 END AS gender_signed
FROM members
