-- uses: roster_entries
WITH states AS (
    SELECT ref_num, day, stdnt_id,
           coalesce(last(action ORDER BY log_day, log_id) = 'A', false) AS inside,
           coalesce(last(action ORDER BY log_day, log_id) FILTER (log_day < day) = 'A', false)
               AS was_inside
    FROM (SELECT DISTINCT ref_num, log_day AS day FROM roster_entries)
    JOIN roster_entries USING (ref_num)
    WHERE log_day <= day
    GROUP BY ref_num, day, stdnt_id
)
SELECT ref_num, day AS log_day,
       count(*) FILTER (inside AND NOT was_inside) AS joined,
       count(*) FILTER (was_inside AND NOT inside) AS departed,
       count(*) FILTER (inside) AS headcount
FROM states
GROUP BY ref_num, day
