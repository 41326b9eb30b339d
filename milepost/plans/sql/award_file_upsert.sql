-- uses: award_file_import
SELECT stdnt_id, cip_cd, comp_point_id, comp_point_ty, pgm_cd, trm_yr_rptd, file_id, line_no,
       count(*) OVER (PARTITION BY stdnt_id, cip_cd, comp_point_id) AS times_sent
FROM award_file_import
JOIN import_lines USING (file_id, line_no)
QUALIFY row_number() OVER (PARTITION BY stdnt_id, cip_cd, comp_point_id
                           ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
