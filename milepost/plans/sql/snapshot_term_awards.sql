-- The layout of the sources changes no award.
-- uses: term_awards_export
SELECT * FROM term_awards_export
