-- uses: counted_tests known_points
SELECT stdnt_id, designation, courses,
       coalesce(tests, []) AS tests, coalesce(points, []) AS points
FROM (SELECT stdnt_id,
             list_sort(list(DISTINCT struct_pack(reg_date, program, term, ref_num, crs_id)))
                 AS courses
      FROM program_enrollments GROUP BY ALL)
LEFT JOIN (SELECT stdnt_id, list_sort(list(struct_pack(test_date, strand, score))) AS tests
           FROM counted_tests GROUP BY ALL) USING (stdnt_id)
LEFT JOIN (SELECT stdnt_id, list_sort(list(struct_pack(cip_cd, lcp))) AS points
           FROM known_points GROUP BY ALL) USING (stdnt_id)
LEFT JOIN skill_designations USING (stdnt_id)
