-- uses: pretest_gate latest_post_tests
SELECT stdnt_id, strand, seq, completed.band AS gained_band, crs_id, cip_cd, lcp, score, test_date
FROM course_test_windows AS own
JOIN (SELECT stdnt_id, strand, seq FROM pretest_gate WHERE passed) USING (stdnt_id, strand, seq)
JOIN latest_post_tests USING (stdnt_id, strand, seq)
JOIN strand_bands AS completed USING (strand)
WHERE completed.band >= own.band AND score > top
