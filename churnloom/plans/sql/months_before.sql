SELECT msno, registration_init_time, day AS regdate,
       coalesce(floor((DATE '2017-03-31' - day) / 30), -1)::BIGINT AS months_before
FROM members LEFT JOIN calendar ON packed = registration_init_time
