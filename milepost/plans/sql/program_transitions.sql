-- uses: clean_reported_classes
WITH stages AS (
    SELECT stdnt_id, term,
           CASE WHEN bool_or(ics_num = '13204') THEN 'ESOL'
                WHEN bool_or(ics_num IN ('13104', '13201', '13203')) THEN 'ABE'
                WHEN bool_or(ics_num = '13202') THEN 'AHS'
                ELSE 'OTHER' END AS stage
    FROM clean_reported_classes
    WHERE term IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT earlier.term, earlier.stage AS from_stage, coalesce(later.stage, 'NONE') AS to_stage,
           count(*) AS students
    FROM stages AS earlier
    JOIN calendar USING (term)
    LEFT JOIN stages AS later ON later.stdnt_id = earlier.stdnt_id AND later.term = next_term
    WHERE earlier.term < (SELECT max(term) FROM stages)
    GROUP BY ALL
)
SELECT *, students / sum(students) OVER (PARTITION BY term, from_stage) AS share FROM moves
