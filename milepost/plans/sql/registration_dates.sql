-- uses: clean_log
SELECT stdnt_id, ref_num, max(log_day) AS reg_date, min(log_day) AS first_add_date,
       count(DISTINCT log_id) AS adds
FROM clean_log
WHERE action = 'A' AND log_day IS NOT NULL
GROUP BY ALL
