-- uses: aid_terms
WITH plans(run_kind, build_mode, types) AS (
    VALUES ('B', '35', [6, 4, 1, 2]), ('E', '35', [6, 4, 9, 7, 3, 5, 1, 2]),
           ('B', '8', [6, 4, 8]), ('E', '8', [6, 4, 9, 7, 3, 5, 8])
)
SELECT run_kind, build_mode, generate_subscripts(types, 1)::INT AS step_no,
       unnest(types) AS record_type, :run_term AS term
FROM plans
UNION ALL
SELECT run_kind, build_mode, (len(types) + term_no)::INT, 1, term
FROM plans
JOIN aid_terms ON build_mode = '8'
