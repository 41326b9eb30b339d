-- uses: program_enrollments skill_designations run
SELECT seat.stdnt_id, strand, CASE strand WHEN 'ESOL' THEN designation ELSE strand END AS skill,
       max(test.test_date) AS test_date
FROM program_enrollments AS seat
JOIN run ON term = run_term
LEFT JOIN skill_designations AS chosen ON chosen.stdnt_id = seat.stdnt_id
LEFT JOIN clean_tests AS test
    ON test.stdnt_id = seat.stdnt_id AND score > 0 AND test.test_date <= run_closes
   AND CASE strand
       WHEN 'ESOL' THEN test_type = 'CASA' AND regexp_matches(form, coalesce(designation, 'R|L'))
       ELSE test_type = 'TABE' AND subtest = strand END
WHERE strand IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (
    test.test_date >= run_closes - to_months(CASE strand WHEN 'ESOL' THEN 11 ELSE 12 END)) = 0
