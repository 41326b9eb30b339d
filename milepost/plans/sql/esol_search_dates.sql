-- uses: continuous_start_terms
SELECT stdnt_id, start_term, min(reg_date) AS search_date
FROM continuous_start_terms
JOIN esol_enrollments USING (stdnt_id)
WHERE program = 'ESOL' AND term = start_term
GROUP BY ALL
