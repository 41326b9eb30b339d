-- Reported points without padding; the term is null for an unknown state code.
-- uses: calendar
SELECT rtrim(de1021, ' ') AS stdnt_id,
       rtrim(de1028, ' ') AS state_term,
       rtrim(de2101, ' ') AS cip_cd,
       rtrim(de2105, ' ') AS lcp,
       rtrim(submission_type, ' ') AS submission_type,
       term,
       reporting_year
FROM reported_points
LEFT JOIN calendar ON calendar.state_term = rtrim(de1028, ' ')
