-- uses: award_file_import claims
WITH lost AS (
    SELECT DISTINCT *
    FROM (SELECT file_id, trim(comp_point_id, ' ') AS lcp, term,
                 CASE WHEN student_id LIKE 'D%' THEN right(student_id, 9)
                      ELSE student_id END AS stdnt_id,
                 CASE WHEN type_text = 'AHS' THEN 'LS' WHEN type_text LIKE 'ABE%' THEN 'LA'
                      ELSE 'LE' END AS comp_point_ty
          FROM import_line_check WHERE verdict = 'ok')
    ANTI JOIN (SELECT *, CASE cip_cd WHEN '1532010202' THEN 'LS' WHEN '1532010200' THEN 'LA'
                                     ELSE 'LE' END AS comp_point_ty
               FROM claims)
        USING (stdnt_id, comp_point_ty, lcp, term)
    ANTI JOIN (SELECT *, trim(comp_point_id, ' ') AS lcp, trm_yr_rptd AS term
               FROM award_file_import)
        USING (stdnt_id, comp_point_ty, lcp, term)
    WHERE lcp NOT IN ('', 'Z')
)
SELECT file_id, min(line_no) AS first_bad_line, count(*) AS bad_lines,
       (SELECT count(*) FROM lost WHERE lost.file_id = checked.file_id) AS lost_points
FROM import_line_check AS checked
WHERE verdict <> 'ok'
GROUP BY file_id
