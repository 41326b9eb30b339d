-- The distinct course versions without padding.
SELECT DISTINCT rtrim(crs_id, ' ') AS crs_id,
       rtrim(eff_trm, ' ') AS eff_trm,
       rtrim(end_trm, ' ') AS end_trm,
       rtrim(ics_num, ' ') AS ics_num
FROM course_versions
