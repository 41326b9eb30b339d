-- uses: term_awards_export claims
SELECT stdnt_id, cip_cd, lcp,
       CASE WHEN sent IS NULL THEN 'unclaimed'
            WHEN awards IS NULL THEN 'unsupported' ELSE 'agreed' END AS status,
       completion_date, coalesce(sent, 0) AS submitted_rows
FROM (SELECT stdnt_id, cip_cd, lcp, count(*) AS awards, min(completion_date) AS completion_date
      FROM term_awards_export GROUP BY ALL)
FULL JOIN (SELECT stdnt_id, cip_cd, lcp, count(*) AS sent
           FROM claims WHERE term = :run_term GROUP BY ALL) USING (stdnt_id, cip_cd, lcp)
