-- uses: clean_classes clean_log clean_tests clean_versions
-- uses: clean_reported_classes clean_reported_points
WITH counts AS (
    SELECT 'class_enrollments' AS table_name, count(*) AS total_rows,
           ['unknown_term', 'unknown_course', 'bad_date', 'no_add_entry'] AS rules,
           [count(*) FILTER (term NOT IN (SELECT term FROM calendar)),
            count(*) FILTER (crs_id NOT IN (SELECT crs_id FROM clean_versions)),
            count(*) FILTER (grade_date_text <> '' AND grade_date IS NULL),
            count(*) FILTER (trnsctn_ty = 'A' AND added IS NULL)] AS bad
    FROM clean_classes
    LEFT JOIN (SELECT DISTINCT stdnt_id, ref_num, true AS added FROM clean_log WHERE action = 'A')
        USING (stdnt_id, ref_num)
    UNION ALL
    SELECT 'class_log', count(*), ['bad_date', 'no_seat'],
           [count(*) - count(log_day), count(*) - count(seated)]
    FROM clean_log
    LEFT JOIN (SELECT DISTINCT stdnt_id, ref_num, true AS seated FROM clean_classes)
        USING (stdnt_id, ref_num)
    UNION ALL
    SELECT 'subtests', count(*), ['bad_date', 'bad_score'],
           [count(*) - count(test_date), count(*) - count(*) FILTER (score > 0)]
    FROM clean_tests
    UNION ALL
    SELECT 'reported_classes', count(*), ['unknown_term'], [count(*) - count(term)]
    FROM clean_reported_classes
    UNION ALL
    SELECT 'reported_points', count(*), ['unknown_term'], [count(*) - count(term)]
    FROM clean_reported_points
)
SELECT table_name, unnest(rules) AS rule_name, unnest(bad) AS bad_rows, total_rows FROM counts
