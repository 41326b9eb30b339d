-- uses: clean_log
SELECT DISTINCT added.log_id AS add_log_id, dropped.log_id AS drop_log_id, stdnt_id, ref_num,
       added.logged_at AS added_at, dropped.logged_at AS dropped_at
FROM clean_log AS added
JOIN clean_log AS dropped USING (stdnt_id, ref_num)
WHERE added.action = 'A' AND dropped.action = 'D'
  AND dropped.logged_at > added.logged_at
  AND dropped.logged_at <= added.logged_at + INTERVAL 336 HOUR
