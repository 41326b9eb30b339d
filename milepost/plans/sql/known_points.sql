-- uses: continuous_start_terms clean_reported_points
SELECT stdnt_id, cip_cd,
       CASE WHEN cip_cd = '1532010202' THEN lcp ELSE ltrim(lcp, ' ') END AS lcp,
       min(term) AS first_term
FROM clean_reported_points AS report
LEFT JOIN (SELECT stdnt_id,
                  min(start_term) FILTER (program = 'ESOL') AS english_start,
                  min(start_term) AS earliest_start
           FROM continuous_start_terms
           GROUP BY stdnt_id) USING (stdnt_id)
WHERE report.lcp <> 'Z' AND term < :run_term
  AND CASE cip_cd WHEN '1532010300' THEN term >= english_start AND submission_type <> 'LE'
                  WHEN '1532010200' THEN term >= earliest_start
                  WHEN '1532010202' THEN true END
GROUP BY 1, 2, 3
