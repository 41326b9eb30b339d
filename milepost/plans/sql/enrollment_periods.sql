-- uses: program_reports
WITH steps AS (
    SELECT *, reporting_year - lag(reporting_year)
                  OVER (PARTITION BY stdnt_id, program ORDER BY term) AS step
    FROM (SELECT DISTINCT * FROM program_reports)
), numbered AS (
    SELECT *, count(*) FILTER (step IS NULL OR step >= 2)
                  OVER (PARTITION BY stdnt_id, program ORDER BY term)::INT AS period_no
    FROM steps
)
SELECT stdnt_id, program, period_no, min(term) AS start_term, max(term) AS end_term,
       count(*) AS terms, first(step ORDER BY term) - 1 AS years_away
FROM numbered
GROUP BY stdnt_id, program, period_no
