-- uses: clean_classes calendar
WITH present AS (
    SELECT DISTINCT term, try_cast(left(term, 4) AS INT) AS year, right(term, 1) AS season,
           (try_cast(term AS INT) + CASE season WHEN '3' THEN 8 ELSE 1 END)::VARCHAR AS next_term
    FROM clean_classes
    WHERE regexp_full_match(term, '[0-9]{4}[123]') AND year BETWEEN 1001 AND 9998
)
SELECT present.term,
       row_number() OVER (ORDER BY present.term)::INT AS term_no,
       CASE season WHEN '1' THEN 200 + (year - 1) % 100
                   WHEN '2' THEN 300 + year % 100
                   ELSE 100 + year % 100 END AS state_code,
       present.next_term, own.begin_date, own.end_date, later.begin_date AS next_begin_date
FROM present
LEFT JOIN calendar AS own ON own.term = present.term
LEFT JOIN calendar AS later ON later.term = present.next_term
