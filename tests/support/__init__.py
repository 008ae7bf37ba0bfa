"""Helpers for building test tables and comparing results against DuckDB."""
