-- Reported classes of a known term that belong to English or basic education.
-- uses: clean_reported_classes
SELECT stdnt_id, CASE ics_num WHEN '13204' THEN 'ESOL' ELSE 'ABE' END AS program,
       term, reporting_year
FROM clean_reported_classes
WHERE term IS NOT NULL
  AND (ics_num IN ('13104', '13201', '13202', '13203')
       OR (ics_num = '13204' AND level NOT IN ('H', 'K', 'L', 'M', 'X')))
