-- uses: ahs_awards
SELECT stdnt_id, prefix, count(*) AS list_points, count(first_term) AS held_before,
       count(crs_id) AS earned_now,
       count(*) FILTER (first_term IS NULL AND crs_id IS NULL) AS remaining,
       arg_min(lcp, slot) FILTER (first_term IS NULL AND crs_id IS NULL) AS next_lcp
FROM (SELECT stdnt_id, prefix, lcp, min(slot) AS slot FROM ahs_point_candidates GROUP BY ALL)
LEFT JOIN (SELECT * FROM known_points WHERE cip_cd = '1532010202') USING (stdnt_id, lcp)
LEFT JOIN ahs_awards USING (stdnt_id, lcp)
GROUP BY stdnt_id, prefix
