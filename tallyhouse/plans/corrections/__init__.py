"""Jobs that process ballot inserts, updates and deletes made after the initial count."""
