-- The end-of-term build in mode 35.
-- uses: class_records award_file_import calendar clean_classes clean_profiles clean_tests run
WITH sittings AS (
    SELECT DISTINCT exam_id, rtrim(stdnt_id, ' ') AS stdnt_id, rtrim(cert_cd, ' ') AS cert_cd,
           rtrim(result, ' ') AS result, rtrim(funded, ' ') AS funded
    FROM certifications
    WHERE rtrim(term, ' ') = :run_term
), postings AS (
    SELECT DISTINCT credit_id, rtrim(stdnt_id, ' ') AS stdnt_id, rtrim(crs_id, ' ') AS crs_id,
           rtrim(method, ' ') AS method, hours
    FROM acceleration_credits
    JOIN calendar ON term = :run_term
    WHERE regexp_full_match(posted_dt, '[0-9]{8} *')
      AND try_strptime(left(posted_dt, 8), '%Y%m%d') BETWEEN begin_date AND next_begin_date - 1
), own(record_type, stdnt_id, code, detail, quantity) AS (
    SELECT 4, stdnt_id, ics_num, NULL, count(*) FROM class_records GROUP BY ALL
    UNION ALL
    SELECT 7, stdnt_id, cert_cd, result, count(*) FROM sittings GROUP BY ALL
    UNION ALL
    SELECT 9, stdnt_id, cert_cd, result, count(*) FROM sittings
    WHERE result = 'P' AND funded = 'Y' GROUP BY ALL
    UNION ALL
    SELECT 3, stdnt_id, crs_id, method, coalesce(sum(hours), 0)::DECIMAL(18, 3)
    FROM postings GROUP BY ALL
    UNION ALL
    SELECT 5, rtrim(stdnt_id, ' '), cip_cd, rtrim(comp_point_id, ' '), count(*)
    FROM award_file_import WHERE rtrim(trm_yr_rptd, ' ') = :run_term GROUP BY ALL
), listed AS (
    SELECT DISTINCT stdnt_id FROM own WHERE record_type IN (3, 4, 5)
), built AS (
    SELECT * FROM own
    UNION ALL
    SELECT 1, listed.stdnt_id, sex, residency, NULL
    FROM listed
    LEFT JOIN clean_profiles AS known ON known.stdnt_id = listed.stdnt_id AND eff_trm <= :run_term
    QUALIFY row_number() OVER (
        PARTITION BY listed.stdnt_id ORDER BY eff_trm DESC, profile_id DESC
    ) = 1
    UNION ALL
    SELECT 2, stdnt_id, test_type, subtest, score
    FROM clean_tests
    JOIN listed USING (stdnt_id)
    WHERE score > 0 AND test_date < (SELECT run_closes FROM run)
    QUALIFY row_number() OVER (
        PARTITION BY stdnt_id, test_type, subtest ORDER BY test_date DESC, score DESC
    ) = 1
), history AS (
    SELECT stdnt_id, max(term) FILTER (term < :run_term)::INT AS previous
    FROM clean_classes
    WHERE trnsctn_ty = 'A' AND regexp_full_match(term, '[0-9]{4}[123]') AND term >= '10011'
    GROUP BY stdnt_id
    HAVING bool_or(term = :run_term)
)
SELECT record_type, built.stdnt_id, code, detail, quantity::DECIMAL(18, 3) AS quantity,
       CASE WHEN history.stdnt_id IS NULL THEN 'not_enrolled'
            WHEN previous IS NULL THEN 'new'
            WHEN previous + if(previous % 10 = 3, 8, 1) = :run_term::INT THEN 'continuing'
            ELSE 'returning' END AS student_type
FROM built
LEFT JOIN history ON history.stdnt_id = built.stdnt_id
