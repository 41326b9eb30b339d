-- uses: import_line_check
SELECT file_id, line_no,
       CASE WHEN student_id LIKE 'D%' THEN right(student_id, 9) ELSE student_id END AS stdnt_id,
       CASE WHEN type_text = 'AHS' THEN 'LS'
            WHEN type_text LIKE 'ABE%' THEN 'LA' ELSE 'LE' END AS comp_point_ty,
       CASE type_text WHEN 'AHS' THEN '1532010202'
                      WHEN 'ABE' THEN '1532010200' ELSE '1532010301' END AS cip_cd,
       comp_point_id,
       term AS trm_yr_rptd,
       'Z' AS apprentice_yn,
       CASE type_text WHEN 'AHS' THEN '7517' WHEN 'ABE' THEN '8555' ELSE '8500' END AS pgm_cd
FROM import_line_check
WHERE file_id NOT IN (SELECT file_id FROM import_line_check WHERE verdict <> 'ok')
