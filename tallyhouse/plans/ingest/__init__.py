"""Vote ingestion and export: loading, flattening, exporting and synthetic data generation."""
