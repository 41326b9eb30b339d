-- The enrolments of both programmes; the strand is null for a subject without points.
-- uses: esol_enrollments abe_enrollments
SELECT 'ESOL' AS program, 'ESOL' AS strand, stdnt_id, crs_id, term, ref_num, reg_date, band
FROM esol_enrollments
UNION ALL
SELECT 'ABE', CASE WHEN subject IN ('MA', 'LA', 'RE') THEN subject END,
       stdnt_id, crs_id, term, ref_num, reg_date, band
FROM abe_enrollments
