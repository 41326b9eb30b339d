-- uses: direct_awards_by_term
SELECT * FROM direct_awards_by_term
