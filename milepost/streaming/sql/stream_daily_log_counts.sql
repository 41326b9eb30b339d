-- uses: clean_log
SELECT logged_at::DATE AS logged_day,
       CASE WHEN action IN ('A', 'D', 'W') THEN action ELSE 'OTHER' END AS action,
       count(*) AS entries,
       count(*) FILTER (logged_at::DATE - log_day > 7) AS backdated,
       count(*) - count(log_day) AS undated
FROM (SELECT DISTINCT * FROM clean_log)
GROUP BY 1, 2
