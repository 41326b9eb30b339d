-- uses: award_file_import
WITH deliveries AS (
    SELECT file_id, CAST(row_number() OVER (ORDER BY min(received_at), file_id) AS INT) AS delivery_no,
           file_id IN (SELECT file_id FROM import_line_check WHERE verdict <> 'ok') AS refused
    FROM import_lines
    GROUP BY file_id
), points AS (
    SELECT DISTINCT file_id,
           [stdnt_id, comp_point_ty, cip_cd, comp_point_id, trm_yr_rptd, pgm_cd] AS point
    FROM award_file_import
), compared AS (
    SELECT file_id,
           (SELECT count(*) FROM points WHERE file_id = this.file_id) AS now,
           (SELECT count(*) FROM points WHERE file_id = this.earlier) AS before,
           (SELECT count(*) FROM points AS a JOIN points AS b USING (point)
            WHERE a.file_id = this.file_id AND b.file_id = this.earlier) AS kept
    FROM (SELECT file_id, lag(file_id) OVER (ORDER BY delivery_no) AS earlier
          FROM deliveries WHERE NOT refused) AS this
)
SELECT file_id, delivery_no,
       CASE WHEN refused THEN 'refused' WHEN now = kept AND before = kept THEN 'unchanged'
            ELSE 'changed' END AS status,
       (SELECT count(*) FROM award_file_import WHERE file_id = deliveries.file_id) AS target_rows,
       now - kept AS added, before - kept AS withdrawn, kept
FROM deliveries
LEFT JOIN compared USING (file_id)
