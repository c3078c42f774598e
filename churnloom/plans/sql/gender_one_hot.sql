SELECT msno, gender, if(gender = 'male', 1, 0) AS gen_male, if(gender = 'female', 1, 0) AS gen_female,
       1 - gen_male - gen_female AS gen_unk
FROM members
