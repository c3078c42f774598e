SELECT msno, bd, least(greatest(coalesce(bd, 25), 18), 70) AS age FROM members
