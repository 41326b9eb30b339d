-- uses: course_test_windows counted_tests strand_bands
SELECT stdnt_id, strand, seq, band,
       count(*) FILTER (test_date BETWEEN pre_from AND reg_date) AS pretests,
       count(*) FILTER (test_date BETWEEN pre_from AND reg_date
                        AND score > bottom AND score < top) AS in_band,
       in_band > 0 AS passed
FROM course_test_windows
LEFT JOIN strand_bands USING (strand, band)
LEFT JOIN counted_tests USING (stdnt_id, strand)
GROUP BY stdnt_id, strand, seq, band
