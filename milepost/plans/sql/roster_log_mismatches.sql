-- uses: clean_classes last_roster_entries
SELECT stdnt_id, ref_num,
       CASE WHEN active_rows > 0 THEN 'active'
            WHEN active_rows = 0 THEN 'inactive' ELSE 'missing' END AS seat_state,
       last_action, last_date
FROM (SELECT stdnt_id, ref_num, count(*) FILTER (trnsctn_ty = 'A') AS active_rows
      FROM clean_classes GROUP BY ALL)
FULL JOIN last_roster_entries USING (stdnt_id, ref_num)
WHERE coalesce(last_action IN ('A', 'W'), false) <> (seat_state = 'active')
