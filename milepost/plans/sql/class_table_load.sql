-- uses: clean_classes calendar
SELECT * EXCLUDE (grade_date_text), count(*) AS copies
FROM clean_classes
WHERE term IN (SELECT term FROM calendar)
GROUP BY ALL
