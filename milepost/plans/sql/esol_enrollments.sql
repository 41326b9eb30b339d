-- uses: class_course_versions registration_dates clean_catalog
SELECT DISTINCT stdnt_id, crs_id, term, ref_num, reg_date, last_att_date, level,
       coalesce(list_position(['B', 'C', 'D', 'E', 'F', 'G'], level) - 1, 0)::INT AS band
FROM clean_classes
JOIN class_course_versions USING (stdnt_id, crs_id, term, ref_num)
JOIN registration_dates USING (stdnt_id, ref_num)
JOIN clean_catalog USING (crs_id)
WHERE trnsctn_ty = 'A' AND ics_num = '13204' AND point_type = 'AF'
  AND eff_trm <= term AND (end_trm = '' OR end_trm >= term)
  AND level NOT IN ('H', 'K', 'L', 'M', 'X')
