-- Reported classes without padding; the term is null for an unknown state code.
-- uses: calendar
SELECT rtrim(de1021, ' ') AS stdnt_id,
       rtrim(de1028, ' ') AS state_term,
       rtrim(de3001, ' ') AS ics_num,
       rtrim(de3022, ' ') AS level,
       term,
       reporting_year
FROM reported_classes
LEFT JOIN calendar ON calendar.state_term = rtrim(de1028, ' ')
