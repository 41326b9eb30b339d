-- uses: new_level_points
SELECT stdnt_id, cip_cd, lcp, strand AS subject, completion_date, seq, crs_id
FROM new_level_points
WHERE strand <> 'ESOL'
