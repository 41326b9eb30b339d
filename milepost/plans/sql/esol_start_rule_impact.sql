-- uses: continuous_start_terms claims
WITH steps AS (
    SELECT *,
           reporting_year - lag(reporting_year) OVER (PARTITION BY stdnt_id ORDER BY term) AS step
    FROM prior_class_history
    WHERE program = 'ESOL'
), chained AS (
    SELECT stdnt_id, coalesce(max(term) FILTER (step >= 2), min(term)) AS chained_start
    FROM steps
    GROUP BY stdnt_id
    HAVING max(reporting_year) > (SELECT run_year - 2 FROM run)
)
SELECT stdnt_id, start_term, chained_start,
       (SELECT count(DISTINCT lcp) FROM claims
        WHERE claims.stdnt_id = chained.stdnt_id AND cip_cd = '1532010300'
          AND submission_type <> 'LE'
          AND term >= chained_start AND term < start_term) AS lapsed_points
FROM chained
JOIN continuous_start_terms USING (stdnt_id)
WHERE program = 'ESOL' AND chained_start <> start_term
