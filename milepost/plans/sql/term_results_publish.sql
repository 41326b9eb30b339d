-- A first publication: it holds nothing if a point is too wide for the target.
-- uses: continuous_start_terms skill_designations term_awards_export term_build_run
WITH published AS (
    SELECT 'start_terms' AS table_name, stdnt_id, start_term AS term, program AS type
    FROM continuous_start_terms
    UNION ALL BY NAME
    SELECT 'designations' AS table_name, stdnt_id, designation FROM skill_designations
    UNION ALL BY NAME
    SELECT 'points' AS table_name, * FROM term_build_run
)
SELECT table_name, term, type, designation, NULL::INT AS isn_st_ocp_lcp_stdnt_a,
       NULL::TEXT AS add_date, NULL::TEXT AS add_time,
       NULL::TEXT AS add_user_id, NULL::TEXT AS add_pgm,
       NULL::TEXT AS maint_date, NULL::TEXT AS maint_time,
       NULL::TEXT AS maint_user_id, NULL::TEXT AS maint_pgm, NULL::INT AS hold,
       stdnt_id, comp_point_ty, cip_cd, comp_point_id, NULL::TEXT AS trm_yr, trm_yr_rptd,
       NULL::TEXT AS compl_dt, apprentice_yn, pgm_cd
FROM published
WHERE (SELECT count(*) FROM term_build_run) = (SELECT count(*) FROM term_awards_export)
