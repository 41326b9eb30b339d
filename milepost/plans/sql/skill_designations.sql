-- uses: esol_entry_tests
WITH scores AS (
    SELECT stdnt_id, start_term,
           coalesce(max(score) FILTER (skill = 'R'), 0)::DECIMAL(8, 3) AS reading_score,
           coalesce(max(score) FILTER (skill = 'L'), 0)::DECIMAL(8, 3) AS listening_score
    FROM esol_entry_tests
    JOIN esol_search_dates USING (stdnt_id)
    GROUP BY stdnt_id, start_term
)
SELECT stdnt_id, reading_score, listening_score,
       CASE WHEN listening_score < reading_score THEN 'L' ELSE 'R' END AS weaker_skill,
       start_term < '20171' AND :run_term >= '20171' AS overridden,
       CASE WHEN overridden THEN 'R' ELSE weaker_skill END AS designation
FROM scores
