-- uses: esol_awards
WITH own_post_tests AS (
    SELECT stdnt_id, strand, seq, band AS own_band, test_date, score
    FROM course_test_windows
    JOIN pretest_gate USING (stdnt_id, strand, seq, band)
    JOIN counted_tests USING (stdnt_id, strand)
    WHERE strand = 'ESOL' AND passed AND test_date BETWEEN reg_date AND post_to
    QUALIFY row_number() OVER (PARTITION BY stdnt_id, seq ORDER BY test_date DESC, score DESC) = 1
), by_course AS (
    SELECT stdnt_id, lcp, arg_min(test_date, seq) AS course_date
    FROM own_post_tests
    JOIN strand_bands USING (strand)
    ANTI JOIN known_points USING (stdnt_id, cip_cd, lcp)
    WHERE band >= own_band AND score > top
    GROUP BY ALL
)
SELECT stdnt_id, lcp, completion_date AS overall_date, course_date,
       CASE WHEN course_date IS NULL THEN 'overall_only'
            WHEN overall_date IS NULL THEN 'course_only'
            WHEN overall_date = course_date THEN 'same' ELSE 'redated' END AS effect
FROM esol_awards
FULL JOIN by_course USING (stdnt_id, lcp)
