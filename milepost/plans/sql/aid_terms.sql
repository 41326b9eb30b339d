-- The terms with aid, in order, each with its state code and next term.
-- uses: aid_records
SELECT term,
       row_number() OVER (ORDER BY term)::INT AS term_no,
       CASE right(term, 1) WHEN '1' THEN 200 + (left(term, 4)::INT - 1) % 100
                           WHEN '2' THEN 300 + left(term, 4)::INT % 100
                           ELSE 100 + left(term, 4)::INT % 100 END AS state_code,
       (term::INT + CASE right(term, 1) WHEN '3' THEN 8 ELSE 1 END)::VARCHAR AS next_term
FROM (SELECT DISTINCT term FROM aid_records)
