-- The first gain of each point that the student does not hold.
-- uses: level_gains known_points
SELECT stdnt_id, cip_cd, lcp, strand, test_date AS completion_date, seq, crs_id
FROM level_gains
ANTI JOIN known_points USING (stdnt_id, cip_cd, lcp)
QUALIFY seq = min(seq) OVER (PARTITION BY stdnt_id, cip_cd, lcp)
