-- uses: clean_classes passing_grades
SELECT DISTINCT stdnt_id, crs_id, term, grade_date
FROM clean_classes
JOIN passing_grades USING (grade)
