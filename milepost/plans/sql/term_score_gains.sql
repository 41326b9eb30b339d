-- uses: daily_skill_scores calendar
WITH pre AS (
    SELECT stdnt_id, skill, term, test_date, score, band
    FROM daily_skill_scores
    JOIN calendar ON test_date BETWEEN (begin_date - to_months(12))::DATE AND begin_date
    QUALIFY test_date = max(test_date) OVER (PARTITION BY stdnt_id, skill, term)
), post AS (
    SELECT stdnt_id, skill, term, test_date, score, band
    FROM daily_skill_scores
    JOIN calendar ON test_date > begin_date AND test_date <= next_begin_date
    QUALIFY test_date = max(test_date) OVER (PARTITION BY stdnt_id, skill, term)
)
SELECT stdnt_id, skill, term, pre.test_date AS pre_date, pre.score AS pre_score,
       post.test_date AS post_date, post.score AS post_score,
       (post.score - pre.score)::DECIMAL(8, 3) AS gain, post.band - pre.band AS bands_gained
FROM pre
JOIN post USING (stdnt_id, skill, term)
