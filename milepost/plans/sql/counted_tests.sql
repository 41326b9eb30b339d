-- uses: skill_designations
SELECT stdnt_id, 'ESOL' AS strand, test_date, score
FROM clean_tests
JOIN skill_designations USING (stdnt_id)
WHERE test_type = 'CASA' AND contains(form, designation) AND score > 0 AND test_date IS NOT NULL
UNION
SELECT stdnt_id, subtest, test_date, score
FROM clean_tests
SEMI JOIN abe_enrollments USING (stdnt_id)
WHERE test_type = 'TABE' AND subtest IN ('MA', 'LA', 'RE') AND score > 0 AND test_date IS NOT NULL
