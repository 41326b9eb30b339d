-- uses: program_enrollments program_reports
SELECT program, stdnt_id, term, reporting_year, count(term) AS class_rows
FROM (SELECT DISTINCT program, stdnt_id FROM program_enrollments)
LEFT JOIN (SELECT * FROM program_reports WHERE term < :run_term) USING (program, stdnt_id)
GROUP BY ALL
