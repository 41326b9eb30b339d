-- uses: clean_tests strand_bands
WITH days AS (
    SELECT stdnt_id,
           CASE WHEN test_type = 'TABE' THEN subtest
                WHEN contains(form, 'R') THEN 'R' ELSE 'L' END AS skill,
           test_date, max(score) AS score
    FROM clean_tests
    WHERE score > 0 AND test_date IS NOT NULL
      AND (test_type = 'CASA' OR (test_type = 'TABE' AND subtest IN ('MA', 'LA', 'RE')))
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM strand_bands
           WHERE strand = CASE WHEN skill IN ('R', 'L') THEN 'ESOL' ELSE skill END
             AND top < score)::INT AS band
FROM days
