-- uses: new_level_points
SELECT stdnt_id, strand, seq, crs_id, ref_num,
       CASE WHEN own.band IS NULL OR (strand <> 'ESOL' AND own.band NOT BETWEEN 0 AND 3)
                THEN 'no_band'
            WHEN strand = 'ESOL' AND designation IS NULL THEN 'no_designation'
            WHEN pretests = 0 THEN 'no_pretest'
            WHEN NOT passed THEN 'pretest_out_of_band'
            WHEN post_tests IS NULL THEN 'no_post_test'
            WHEN gains IS NULL THEN 'no_gain'
            WHEN won IS NULL THEN 'already_held'
            ELSE 'awarded' END AS outcome,
       coalesce(won, 0) AS new_points
FROM course_test_windows AS own
JOIN pretest_gate USING (stdnt_id, strand, seq)
LEFT JOIN skill_designations USING (stdnt_id)
LEFT JOIN latest_post_tests USING (stdnt_id, strand, seq)
LEFT JOIN (SELECT stdnt_id, strand, seq, count(*) AS gains FROM level_gains GROUP BY ALL)
    USING (stdnt_id, strand, seq)
LEFT JOIN (SELECT stdnt_id, strand, seq, count(*) AS won FROM new_level_points GROUP BY ALL)
    USING (stdnt_id, strand, seq)
