-- uses: program_enrollments daily_skill_scores
SELECT seat.stdnt_id, strand, term, ref_num, crs_id, seat.band, test_date, test.band AS test_band,
       CASE WHEN test_date IS NULL THEN 'untested'
            WHEN test_date < reg_date - to_months(CASE strand WHEN 'ESOL' THEN 11 ELSE 12 END)
                THEN 'expired'
            WHEN seat.band < test.band THEN 'placed_low'
            WHEN seat.band > test.band THEN 'placed_high'
            ELSE 'matched' END AS status
FROM (SELECT DISTINCT *, CASE strand WHEN 'ESOL' THEN 'R' ELSE strand END AS skill
      FROM program_enrollments
      WHERE strand IS NOT NULL AND band IS NOT NULL) AS seat
ASOF LEFT JOIN daily_skill_scores AS test
    ON seat.stdnt_id = test.stdnt_id AND seat.skill = test.skill AND reg_date >= test_date
