-- uses: active_seats calendar
WITH RECURSIVE mates AS (
    SELECT DISTINCT term, one.stdnt_id, other.stdnt_id AS mate
    FROM active_seats AS one
    JOIN active_seats AS other USING (term, ref_num)
    WHERE term IN (SELECT term FROM calendar)
), labels(term, stdnt_id, group_id) USING KEY (term, stdnt_id) AS (
    SELECT DISTINCT term, stdnt_id, stdnt_id FROM mates
    UNION ALL
    SELECT mates.term, mate, min(labels.group_id)
    FROM labels
    JOIN mates ON mates.term = labels.term AND mates.stdnt_id = labels.stdnt_id
    JOIN recurring.labels AS known ON known.term = mates.term AND known.stdnt_id = mate
    WHERE labels.group_id < known.group_id
    GROUP BY mates.term, mate
)
SELECT *, count(*) OVER (PARTITION BY term, group_id) AS group_size FROM labels
