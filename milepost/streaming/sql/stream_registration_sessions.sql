-- uses: clean_log
WITH pauses AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY stdnt_id ORDER BY logged_at)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM clean_log)
), visits AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY stdnt_id ORDER BY logged_at) AS visit
    FROM pauses
)
SELECT stdnt_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
       count(*) AS entries,
       count(*) FILTER (action = 'A') AS adds,
       count(*) FILTER (action = 'D') AS drops
FROM visits
GROUP BY stdnt_id, visit
