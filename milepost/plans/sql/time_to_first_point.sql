-- uses: enrollment_periods claims
WITH first_periods AS (
    SELECT program, start_term, end_term,
           (SELECT min(term) FROM claims
            WHERE claims.stdnt_id = spell.stdnt_id AND term BETWEEN start_term AND end_term
              AND cip_cd = CASE program WHEN 'ESOL' THEN '1532010300' ELSE '1532010200' END
           ) AS point_term
    FROM enrollment_periods AS spell
    WHERE period_no = 1
), durations AS (
    SELECT program, point_term,
           (SELECT count(*) FROM calendar
            WHERE term BETWEEN start_term AND coalesce(point_term, end_term))::INT AS duration
    FROM first_periods
), steps AS (
    SELECT program, duration,
           sum(count(*)) OVER (PARTITION BY program ORDER BY duration DESC)::BIGINT AS at_risk,
           count(point_term) AS earned, count(*) - count(point_term) AS censored
    FROM durations
    GROUP BY program, duration
)
SELECT *, product(1 - earned / at_risk)
              OVER (PARTITION BY program ORDER BY duration) AS still_without
FROM steps
