-- uses: active_seats calendar
SELECT ['course_term', 'course', 'term', 'all'][grouping(seat.crs_id, seat.term) + 1] AS scope,
       coalesce(seat.crs_id, 'ALL') AS crs_id, coalesce(seat.term, 'ALL') AS term,
       count(*) AS seats, count(*) FILTER (is_graded) AS graded,
       count(*) FILTER (is_passed) AS passed, count(DISTINCT stdnt_id) AS students,
       passed / nullif(graded, 0) AS pass_rate
FROM active_seats AS seat
WHERE seat.term IN (SELECT term FROM calendar)
GROUP BY CUBE (seat.crs_id, seat.term)
