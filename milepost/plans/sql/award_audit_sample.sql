-- uses: claims
SELECT term, cip_cd,
       row_number() OVER (PARTITION BY term, cip_cd
           ORDER BY sha256(concat_ws('|', term, cip_cd, stdnt_id, lcp)), stdnt_id)::INT AS draw_no,
       stdnt_id, lcp, count(*) OVER (PARTITION BY term, cip_cd) AS claims
FROM (SELECT DISTINCT stdnt_id, cip_cd, lcp, term FROM claims)
QUALIFY draw_no <= 25
