"""Data sources and sinks: schemas, table stores, the JSON feed and the outbox."""
