-- uses: course_test_windows counted_tests
SELECT stdnt_id, strand, seq,
       count(*) OVER (PARTITION BY stdnt_id, strand, seq) AS post_tests, test_date, score
FROM course_test_windows
JOIN counted_tests USING (stdnt_id, strand)
WHERE test_date BETWEEN post_from AND post_to
QUALIFY row_number() OVER (PARTITION BY stdnt_id, strand, seq
                           ORDER BY test_date DESC, score DESC) = 1
