-- uses: clean_reported_classes clean_reported_points
SELECT 5 AS record_type, state_term, term, reporting_year, count(*) AS row_count,
       count(DISTINCT (stdnt_id, cip_cd, lcp, submission_type)) AS distinct_rows,
       count(DISTINCT stdnt_id) AS students
FROM clean_reported_points
GROUP BY ALL
UNION ALL
SELECT 6, state_term, term, reporting_year, count(*),
       count(DISTINCT (stdnt_id, ics_num, level)), count(DISTINCT stdnt_id)
FROM clean_reported_classes
GROUP BY ALL
