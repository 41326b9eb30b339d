-- uses: daily_skill_scores
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY stdnt_id, skill ORDER BY test_date)
              - row_number() OVER (PARTITION BY stdnt_id, skill, band ORDER BY test_date) AS spell
    FROM daily_skill_scores
)
SELECT stdnt_id, skill, min(test_date) AS valid_from,
       lead(min(test_date)) OVER (PARTITION BY stdnt_id, skill ORDER BY min(test_date)) AS valid_to,
       band, count(*) AS test_days, max(score) AS best_score
FROM runs
GROUP BY stdnt_id, skill, band, spell
