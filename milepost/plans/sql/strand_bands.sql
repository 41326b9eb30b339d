-- Each strand's score bands, and the point for completing each.
SELECT 'ESOL' AS strand, '1532010300' AS cip_cd,
       unnest([0, 1, 2, 3, 4, 5]) AS band,
       unnest([0, 180, 191, 201, 211, 221]) AS bottom,
       unnest([179, 190, 200, 210, 220, 235]) AS top,
       unnest(['A', 'B', 'C', 'D', 'E', 'F']) AS lcp
UNION ALL
SELECT strand, '1532010200',
       unnest([0, 1, 2, 3]),
       unnest([0, 2.0, 4.0, 6.0]),
       unnest([1.9, 3.9, 5.9, 8.9]),
       unnest(points)
FROM (VALUES ('MA', ['A', 'B', 'C', 'D']),
             ('RE', ['E', 'F', 'G', 'H']),
             ('LA', ['J', 'K', 'M', 'N'])) AS subjects(strand, points)
