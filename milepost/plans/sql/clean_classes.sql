-- Class rows without padding, with invalid dates as null.
SELECT rtrim(stdnt_id, ' ') AS stdnt_id,
       rtrim(crs_id, ' ') AS crs_id,
       rtrim(eff_trm, ' ') AS term,
       rtrim(ref_num, ' ') AS ref_num,
       CASE WHEN regexp_full_match(att_date, '[0-9]{8} *') AND att_date >= '1753'
            THEN try_strptime(left(att_date, 8), '%Y%m%d')::DATE END AS last_att_date,
       CASE WHEN regexp_full_match(grd_dt, '[0-9]{8} *') AND grd_dt >= '1753'
            THEN try_strptime(left(grd_dt, 8), '%Y%m%d')::DATE END AS grade_date,
       rtrim(grd_dt, ' ') AS grade_date_text,
       rtrim(grade, ' ') AS grade,
       rtrim(trnsctn_ty, ' ') AS trnsctn_ty
FROM class_enrollments
