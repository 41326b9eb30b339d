-- Record type 6: the run term's active seats that were not first added after the term, each with
-- the category of its course's newest version in effect.
-- uses: clean_classes clean_versions registration_dates run
SELECT seat.stdnt_id, seat.crs_id, seat.ref_num, ics_num
FROM clean_classes AS seat
LEFT JOIN registration_dates USING (stdnt_id, ref_num)
LEFT JOIN clean_versions AS version
    ON version.crs_id = seat.crs_id AND eff_trm <= term AND (end_trm = '' OR end_trm >= term)
WHERE term = :run_term AND trnsctn_ty = 'A'
  AND (first_add_date >= (SELECT run_closes FROM run)) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY seat.stdnt_id, seat.crs_id, seat.ref_num
    ORDER BY eff_trm DESC, ics_num DESC NULLS LAST
) = 1
