WITH cut AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){4}')
                THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           END AS fields
    FROM import_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT file_id, line_no,
           list_transform(fields, lambda f: CASE WHEN f LIKE '"%'
               THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS v
    FROM cut
)
SELECT file_id, line_no,
       CASE WHEN v IS NULL THEN 'malformed'
            WHEN length(v[1]) > 9 AND v[1] NOT LIKE 'D%' THEN 'id_too_long'
            WHEN length(v[2]) > 50 THEN 'type_too_long'
            WHEN length(v[3]) > 2 THEN 'point_too_long'
            WHEN length(v[4]) > 5 THEN 'term_too_long'
            ELSE 'ok' END AS verdict,
       v[1] AS student_id, v[2] AS type_text, v[3] AS comp_point_id, v[4] AS term
FROM unquoted
