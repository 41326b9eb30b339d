-- uses: class_course_versions registration_dates
SELECT DISTINCT stdnt_id, crs_id, term, ref_num, reg_date, last_att_date, subject, level,
       CASE WHEN regexp_full_match(level, '[0-9]{1,9}') THEN level::INT - 1 END AS band
FROM clean_classes
JOIN class_course_versions USING (stdnt_id, crs_id, term, ref_num)
JOIN registration_dates USING (stdnt_id, ref_num)
JOIN (SELECT rtrim(crs_id, ' ') AS crs_id,
             rtrim(subject, ' ') AS subject,
             rtrim(init_func_level, ' ') AS level
      FROM course_subjects) USING (crs_id)
WHERE trnsctn_ty = 'A' AND ics_num IN ('13104', '13201', '13202', '13203')
