"""Readers for the college's source data and writers for job outputs."""
