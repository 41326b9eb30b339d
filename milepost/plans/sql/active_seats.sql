-- Each active seat, with whether any of its rows is graded or passed.
-- uses: clean_classes passing_grades
SELECT stdnt_id, crs_id, term, ref_num,
       count(*) FILTER (grade <> '') > 0 AS is_graded,
       count(*) FILTER (grade IN (SELECT grade FROM passing_grades)) > 0 AS is_passed
FROM clean_classes
WHERE trnsctn_ty = 'A'
GROUP BY stdnt_id, crs_id, term, ref_num
