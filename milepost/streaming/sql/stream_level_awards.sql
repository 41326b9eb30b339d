-- uses: new_level_points
SELECT stdnt_id, CASE strand WHEN 'ESOL' THEN 'ESOL' ELSE 'ABE' END AS program,
       cip_cd, lcp, completion_date
FROM new_level_points
