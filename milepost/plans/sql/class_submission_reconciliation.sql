-- uses: class_course_versions clean_reported_classes
SELECT stdnt_id, term, ics_num, coalesce(held, 0) AS enrolled, coalesce(sent, 0) AS reported,
       CASE WHEN sent IS NULL THEN 'unreported'
            WHEN held IS NULL THEN 'unsupported' ELSE 'count_differs' END AS status
FROM (SELECT stdnt_id, term, ics_num, count(DISTINCT (crs_id, ref_num)) AS held
      FROM class_course_versions GROUP BY ALL)
FULL JOIN (SELECT stdnt_id, term, ics_num, count(*) AS sent
           FROM clean_reported_classes GROUP BY ALL) USING (stdnt_id, term, ics_num)
WHERE term IN (SELECT term FROM calendar)
  AND ics_num IN ('13104', '13201', '13202', '13203', '13204')
  AND held IS DISTINCT FROM sent
