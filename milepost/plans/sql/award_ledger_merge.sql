-- uses: term_awards_export claims
SELECT stdnt_id, cip_cd, lcp, min(term) AS first_term, max(term) AS last_term,
       count(DISTINCT term) AS terms, min(completion_date) AS completion_date
FROM (SELECT stdnt_id, cip_cd, lcp, run_term AS term, completion_date FROM term_awards_export
      UNION ALL
      SELECT stdnt_id, cip_cd, lcp, term, NULL FROM claims WHERE term < :run_term)
GROUP BY ALL
