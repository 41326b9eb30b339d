-- uses: daily_skill_scores
SELECT stdnt_id, skill, max(test_date) AS test_date,
       arg_max(score, test_date) AS score, arg_max(band, test_date) AS band,
       min(test_date) AS first_date, max(score) AS best_score
FROM daily_skill_scores
GROUP BY stdnt_id, skill
