"""Column expressions for the college's text, dates, terms and scores."""
