-- Student profiles of well-formed terms, without padding and with invalid dates as null.
SELECT profile_id, rtrim(stdnt_id, ' ') AS stdnt_id, rtrim(eff_trm, ' ') AS eff_trm,
       CASE WHEN regexp_full_match(birth_dt, '[0-9]{8} *') AND birth_dt >= '1753'
            THEN try_strptime(left(birth_dt, 8), '%Y%m%d')::DATE END AS birth_date,
       rtrim(sex, ' ') AS sex, rtrim(residency, ' ') AS residency
FROM student_profiles
WHERE regexp_full_match(eff_trm, '[0-9]{4}[123] *') AND left(eff_trm, 4) BETWEEN '1001' AND '9998'
