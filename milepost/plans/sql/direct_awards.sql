-- uses: direct_awards_by_term
SELECT * EXCLUDE (term) FROM direct_awards_by_term WHERE term = :run_term
