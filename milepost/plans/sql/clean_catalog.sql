-- The point catalogue without padding.
SELECT rtrim(crs_id, ' ') AS crs_id,
       rtrim(comp_point_ty, ' ') AS point_type,
       rtrim(comp_point_id, ' ') AS lcp,
       comp_point_seq AS slot,
       rtrim(cip_cd, ' ') AS cip_cd,
       rtrim(eff_trm, ' ') AS eff_trm,
       rtrim(end_trm, ' ') AS end_trm,
       rtrim(initial_functioning_level, ' ') AS level
FROM point_catalog
