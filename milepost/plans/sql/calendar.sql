-- The terms in time order, each with the term that follows it.
SELECT rtrim(term, ' ') AS term,
       row_number() OVER in_order AS term_no,
       rtrim(state_term, ' ') AS state_term,
       rtrim(state_year, ' ') AS state_year,
       left(state_year, 4)::INT AS reporting_year,
       strptime(sess_beg_dt, '%Y%m%d')::DATE AS begin_date,
       strptime(sess_end_dt, '%Y%m%d')::DATE AS end_date,
       rtrim(lead(term) OVER in_order, ' ') AS next_term,
       strptime(lead(sess_beg_dt) OVER in_order, '%Y%m%d')::DATE AS next_begin_date
FROM term_xwalk
WINDOW in_order AS (ORDER BY term)
