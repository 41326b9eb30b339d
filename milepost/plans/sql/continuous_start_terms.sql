-- uses: prior_class_history run
WITH steps AS (
    SELECT *, reporting_year - lag(reporting_year)
                  OVER (PARTITION BY program, stdnt_id ORDER BY term) AS years_since_previous
    FROM prior_class_history
)
SELECT stdnt_id, program,
       CASE WHEN count(term) = 0 THEN :run_term
            WHEN program = 'ESOL' AND min(reporting_year) <= (SELECT run_year - 2 FROM run)
                THEN :run_term
            WHEN program = 'ESOL' THEN min(term)
            WHEN max(reporting_year) <= (SELECT run_year - 2 FROM run) THEN :run_term
            ELSE coalesce(max(term) FILTER (years_since_previous >= 2), min(term))
       END AS start_term
FROM steps
GROUP BY stdnt_id, program
