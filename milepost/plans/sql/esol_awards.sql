-- uses: new_level_points
SELECT stdnt_id, cip_cd, lcp, completion_date, seq, crs_id
FROM new_level_points
WHERE strand = 'ESOL'
