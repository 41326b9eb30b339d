-- uses: passing_completions clean_catalog clean_versions
WITH lists AS (
    SELECT replace(crs_id, '*', '') AS prefix, slot, min(lcp) AS lcp
    FROM clean_catalog
    WHERE point_type = 'LS' AND slot >= 1 AND lcp IS NOT NULL
      AND eff_trm <= :run_term AND (end_trm = '' OR end_trm >= :run_term)
    GROUP BY ALL
)
SELECT stdnt_id, crs_id, grade_date,
       row_number() OVER (PARTITION BY stdnt_id, crs_id, grade_date
                          ORDER BY prefix, slot)::INT AS choice,
       prefix, slot, lcp
FROM passing_completions
JOIN lists ON starts_with(crs_id, prefix)
WHERE term = :run_term AND crs_id IN (SELECT crs_id FROM clean_versions WHERE ics_num = '13202')
