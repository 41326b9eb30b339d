-- The one row that describes the run term.
-- uses: calendar
SELECT term AS run_term, reporting_year AS run_year, next_begin_date AS run_closes
FROM calendar
WHERE term = :run_term
