-- uses: import_line_check
WITH counts AS (
    SELECT file_id, count(verdict) AS data_lines,
           count(*) FILTER (verdict <> 'ok') AS bad_lines,
           min(line_no) FILTER (verdict <> 'ok') AS first_bad_line,
           arg_min(verdict, line_no) FILTER (verdict <> 'ok') AS first_verdict
    FROM (SELECT DISTINCT file_id FROM import_lines)
    LEFT JOIN import_line_check USING (file_id)
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN data_lines = 0 THEN 'empty'
            WHEN bad_lines > 0 THEN 'refused' ELSE 'accepted' END AS status,
       * EXCLUDE (file_id)
FROM counts
