-- uses: ahs_point_candidates known_points
WITH RECURSIVE turns AS (
    SELECT stdnt_id, crs_id, grade_date, list(lcp ORDER BY choice) AS choices,
           row_number() OVER (PARTITION BY stdnt_id ORDER BY grade_date NULLS LAST, crs_id) AS turn
    FROM ahs_point_candidates
    ANTI JOIN (SELECT * FROM known_points WHERE cip_cd = '1532010202') USING (stdnt_id, lcp)
    GROUP BY stdnt_id, crs_id, grade_date
), taken AS (
    SELECT DISTINCT stdnt_id, 0::BIGINT AS turn, NULL::VARCHAR AS lcp, []::VARCHAR[] AS earlier
    FROM turns
    UNION ALL
    SELECT turns.stdnt_id, turns.turn,
           list_filter(choices, lambda c: NOT list_contains(list_append(earlier, lcp), c))[1],
           list_append(earlier, lcp)
    FROM taken
    JOIN turns ON turns.stdnt_id = taken.stdnt_id AND turns.turn = taken.turn + 1
)
SELECT stdnt_id, '1532010202' AS cip_cd, lcp, grade_date AS completion_date, crs_id
FROM taken
JOIN turns USING (stdnt_id, turn)
WHERE lcp IS NOT NULL
