SELECT msno, registered_via, if(registered_via IN (3, 4, 7, 9, 13), 0, 1) AS reg_via_unk,
       gender, if(gender IN ('male', 'female'), 0, 1) AS gen_unk
FROM members
