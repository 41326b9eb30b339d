-- uses: term_awards_export
WITH shaped AS (
    SELECT CASE WHEN stdnt_id LIKE 'D%' THEN right(stdnt_id, 9) ELSE stdnt_id END AS stdnt_id,
           CASE program WHEN 'AHS' THEN 'LS' WHEN 'ABE' THEN 'LA' ELSE 'LE' END AS comp_point_ty,
           CASE WHEN program IN ('AHS', 'ABE') THEN cip_cd ELSE '1532010301' END AS cip_cd,
           lcp AS comp_point_id,
           run_term AS trm_yr_rptd,
           'Z' AS apprentice_yn,
           CASE program WHEN 'AHS' THEN '7517' WHEN 'ABE' THEN '8555' ELSE '8500' END AS pgm_cd
    FROM term_awards_export
)
SELECT * FROM shaped
WHERE NOT EXISTS (SELECT 1 FROM shaped WHERE length(stdnt_id) > 9 OR length(comp_point_id) > 2)
