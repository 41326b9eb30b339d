-- uses: aid_records aid_terms calendar clean_classes clean_profiles
WITH aided AS (
    SELECT term, stdnt_id, count(*) AS aid_records, sum(amount)::DECIMAL(19, 2) AS aid_amount
    FROM aid_records
    GROUP BY ALL
), seats AS (
    SELECT term, stdnt_id, count(DISTINCT (crs_id, ref_num)) AS classes
    FROM clean_classes
    WHERE trnsctn_ty = 'A'
    GROUP BY ALL
)
SELECT aided.term, aided.stdnt_id, aid_terms.term_no, state_code, own.begin_date,
       later.begin_date AS next_begin_date, birth_date, sex, residency,
       coalesce(classes, 0) AS classes, aid_records, aid_amount
FROM aided
JOIN aid_terms USING (term)
LEFT JOIN seats USING (term, stdnt_id)
LEFT JOIN calendar AS own ON own.term = aided.term
LEFT JOIN calendar AS later ON later.term = aid_terms.next_term
LEFT JOIN clean_profiles AS profile ON profile.stdnt_id = aided.stdnt_id AND eff_trm <= aided.term
QUALIFY row_number() OVER (
    PARTITION BY aided.term, aided.stdnt_id ORDER BY eff_trm DESC, profile_id DESC
) = 1
