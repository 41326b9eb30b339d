-- The distinct dated adds, drops and withdrawals of the log.
-- uses: clean_log
SELECT DISTINCT log_id, stdnt_id, ref_num, action, log_day
FROM clean_log
WHERE action IN ('A', 'D', 'W') AND log_day IS NOT NULL
