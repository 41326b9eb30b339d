-- uses: last_roster_entries
SELECT ref_num,
       count(*) FILTER (last_action = 'A') AS enrolled,
       count(*) FILTER (last_action = 'D') AS dropped,
       count(*) FILTER (last_action = 'W') AS withdrawn,
       max(last_date) AS last_date
FROM last_roster_entries
GROUP BY ref_num
