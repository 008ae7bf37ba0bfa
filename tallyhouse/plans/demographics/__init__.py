"""Voter demographics: age and gender statistics, and results by group."""
