-- uses: clean_tests
WITH ranges AS (
    SELECT translate(rtrim(form, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form,
           rtrim(subtest, ' ') AS subtest, lower_range, upper_range
    FROM form_ranges
    WHERE lower_range IS NOT NULL AND upper_range IS NOT NULL
)
SELECT stdnt_id, form, subtest, test_date, score,
       CASE WHEN score IS NULL OR score <= 0 THEN 'no_score'
            WHEN count(lower_range) = 0 THEN 'no_range'
            WHEN bool_or(score BETWEEN lower_range AND upper_range) THEN 'in_range'
            ELSE 'out_of_range' END AS status
FROM clean_tests
LEFT JOIN ranges USING (form, subtest)
WHERE test_type = 'TABE'
GROUP BY stdnt_id, form, subtest, test_date, score
