-- uses: esol_search_dates clean_tests
SELECT stdnt_id, CASE WHEN contains(form, 'R') THEN 'R' ELSE 'L' END AS skill,
       form, score, test_date
FROM esol_search_dates
JOIN clean_tests USING (stdnt_id)
WHERE test_type = 'CASA' AND score > 0 AND test_date <= search_date
QUALIFY row_number() OVER (PARTITION BY stdnt_id, skill
                           ORDER BY test_date DESC, score DESC, form NULLS LAST) = 1
