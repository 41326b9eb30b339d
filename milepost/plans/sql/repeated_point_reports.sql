-- uses: claims
SELECT stdnt_id, cip_cd, lcp, count(DISTINCT term) AS terms,
       min(term) AS first_term, max(term) AS last_term, count(*) AS report_rows
FROM claims
GROUP BY ALL
HAVING terms > 1
