-- uses: esol_awards abe_awards ahs_awards direct_awards
SELECT *, :run_term AS run_term
FROM (SELECT stdnt_id, 'ESOL' AS program, cip_cd, lcp, completion_date FROM esol_awards
      UNION ALL SELECT stdnt_id, 'ABE', cip_cd, lcp, completion_date FROM abe_awards
      UNION ALL SELECT stdnt_id, 'AHS', cip_cd, lcp, completion_date FROM ahs_awards
      UNION ALL SELECT stdnt_id, program, cip_cd, lcp, completion_date FROM direct_awards)
