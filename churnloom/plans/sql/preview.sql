SELECT * FROM score_encoded ORDER BY msno LIMIT 5
