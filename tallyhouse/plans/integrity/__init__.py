"""Integrity checks that flag duplicate or irregular voting for auditors to review."""
