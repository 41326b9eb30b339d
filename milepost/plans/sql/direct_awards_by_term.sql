-- The direct points of every calendar term, each term taken on its own.
-- uses: passing_completions clean_catalog clean_reported_points
SELECT DISTINCT stdnt_id, term, point_type AS program, cip_cd, lcp, grade_date AS completion_date
FROM passing_completions AS passed
JOIN clean_catalog AS listed USING (crs_id)
WHERE term IN (SELECT term FROM calendar)
  AND lcp IS NOT NULL
  AND cip_cd = CASE point_type WHEN 'L9' THEN '1533010200' WHEN 'LE' THEN '1532010303' END
  AND NOT EXISTS (SELECT 1 FROM clean_reported_points AS report
                  WHERE report.stdnt_id = passed.stdnt_id
                    AND report.lcp = listed.lcp
                    AND report.term < passed.term)
