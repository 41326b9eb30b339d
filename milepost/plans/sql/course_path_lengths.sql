-- uses: active_seats calendar
WITH RECURSIVE taken AS (
    SELECT DISTINCT stdnt_id, crs_id, term, next_term FROM active_seats JOIN calendar USING (term)
), links AS (
    SELECT earlier.crs_id AS from_crs, later.crs_id AS to_crs
    FROM taken AS earlier
    JOIN (SELECT crs_id, count(DISTINCT stdnt_id) AS takers FROM taken GROUP BY ALL) USING (crs_id)
    JOIN taken AS later ON later.stdnt_id = earlier.stdnt_id AND later.term = earlier.next_term
    WHERE later.crs_id <> earlier.crs_id
    GROUP BY earlier.crs_id, later.crs_id, takers
    HAVING count(DISTINCT earlier.stdnt_id) * 20 >= takers
), paths(from_crs, to_crs, hops) USING KEY (from_crs, to_crs) AS (
    SELECT from_crs, to_crs, 1 FROM links
    UNION ALL
    SELECT DISTINCT paths.from_crs, links.to_crs, hops + 1
    FROM paths
    JOIN links ON links.from_crs = paths.to_crs AND links.to_crs <> paths.from_crs
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths AS known
                      WHERE known.from_crs = paths.from_crs AND known.to_crs = links.to_crs)
)
SELECT * FROM paths
