-- uses: clean_log
SELECT stdnt_id, ref_num, log_day AS reg_date, log_id
FROM clean_log
WHERE action = 'A' AND log_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stdnt_id, ref_num ORDER BY log_day DESC, log_id DESC) = 1
