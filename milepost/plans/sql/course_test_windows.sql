-- uses: program_enrollments run
WITH this_term AS (
    SELECT *, row_number() OVER in_order AS seq, lead(reg_date) OVER in_order AS next_reg_date
    FROM program_enrollments
    WHERE term = :run_term AND strand IS NOT NULL
    WINDOW in_order AS (PARTITION BY stdnt_id, strand
                        ORDER BY reg_date, ref_num, crs_id, band NULLS LAST)
), all_terms AS (
    SELECT stdnt_id, strand, reg_date AS nth_reg_date,
           row_number() OVER (PARTITION BY stdnt_id, strand ORDER BY reg_date) AS seq
    FROM program_enrollments
)
SELECT stdnt_id, strand, seq::INT AS seq, crs_id, ref_num, band, reg_date,
       (reg_date - to_months(CASE strand WHEN 'ESOL' THEN 11 ELSE 12 END))::DATE AS pre_from,
       CASE strand WHEN 'ESOL' THEN nth_reg_date ELSE reg_date END AS post_from,
       coalesce(next_reg_date, (SELECT run_closes FROM run)) AS post_to
FROM this_term
JOIN all_terms USING (stdnt_id, strand, seq)
