-- uses: program_reports
WITH attendance AS (
    SELECT DISTINCT stdnt_id, program, term,
           min(term) OVER (PARTITION BY stdnt_id, program) AS cohort_term
    FROM program_reports
), grid AS (
    SELECT program, cohort_term, term, cohort_size
    FROM (SELECT program, cohort_term, count(DISTINCT stdnt_id) AS cohort_size
          FROM attendance GROUP BY ALL)
    JOIN calendar ON term BETWEEN cohort_term AND (SELECT max(term) FROM attendance)
)
SELECT program, cohort_term, term,
       row_number() OVER (PARTITION BY program, cohort_term ORDER BY term)::INT - 1 AS terms_since,
       cohort_size, count(stdnt_id) AS attending, count(stdnt_id) / cohort_size AS retention
FROM grid
LEFT JOIN attendance USING (program, cohort_term, term)
GROUP BY program, cohort_term, term, cohort_size
