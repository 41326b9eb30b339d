-- uses: clean_classes clean_versions
SELECT DISTINCT stdnt_id, crs_id, term, ref_num,
       eff_trm AS version_from, end_trm AS version_to, ics_num
FROM clean_classes
JOIN clean_versions USING (crs_id)
WHERE trnsctn_ty = 'A' AND eff_trm <= term AND (end_trm = '' OR end_trm >= term)
