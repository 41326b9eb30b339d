-- uses: registration_dates clean_classes clean_versions
SELECT * FROM registration_dates
WHERE stdnt_id IN (
    SELECT stdnt_id
    FROM clean_classes
    JOIN clean_versions USING (crs_id)
    WHERE term = :run_term AND trnsctn_ty = 'A'
      AND ics_num IN ('13104', '13201', '13202', '13203', '13204')
)
