-- The last add, drop or withdrawal of each student and section.
-- uses: roster_entries
SELECT stdnt_id, ref_num, action AS last_action, log_day AS last_date
FROM roster_entries
QUALIFY row_number() OVER (PARTITION BY stdnt_id, ref_num ORDER BY log_day DESC, log_id DESC) = 1
