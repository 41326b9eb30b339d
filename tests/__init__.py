"""Tests for the library. All students, courses and files are synthetic."""
