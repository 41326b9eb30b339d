-- Reported rows that claim a real point of one of the five programmes in a known term.
-- uses: clean_reported_points
SELECT stdnt_id, cip_cd, ltrim(lcp, ' ') AS lcp, term, submission_type
FROM clean_reported_points
WHERE term IS NOT NULL
  AND cip_cd IN ('1532010300', '1532010200', '1532010202', '1533010200', '1532010303')
  AND ltrim(lcp, ' ') NOT IN ('', 'Z')
