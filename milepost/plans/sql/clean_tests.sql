-- Test rows without padding, with forms in upper case and invalid dates as null.
SELECT rtrim(student_id, ' ') AS stdnt_id,
       rtrim(tst_ty, ' ') AS test_type,
       translate(rtrim(tst_frm, ' '), 'abcdefghijklmnopqrstuvwxyz',
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form,
       rtrim(subtest, ' ') AS subtest,
       CASE WHEN regexp_full_match(tst_dt, '[0-9]{8} *') AND tst_dt >= '1753'
            THEN try_strptime(left(tst_dt, 8), '%Y%m%d')::DATE END AS test_date,
       tst_scr AS score
FROM subtests
