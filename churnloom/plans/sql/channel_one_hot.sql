SELECT msno, registered_via, if(registered_via = 3, 1, 0) AS reg_via_3, if(registered_via = 4, 1, 0) AS reg_via_4,
       if(registered_via = 7, 1, 0) AS reg_via_7, if(registered_via = 9, 1, 0) AS reg_via_9,
       if(registered_via = 13, 1, 0) AS reg_via_13, if(registered_via IN (3, 4, 7, 9, 13), 0, 1) AS reg_via_unk
FROM members
