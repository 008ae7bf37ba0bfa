"""Data quality checks and repairs for stored votes and the feed, run before relying on a count."""
