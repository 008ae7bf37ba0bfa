"""Time-series analysis of turnout and vote counts."""
