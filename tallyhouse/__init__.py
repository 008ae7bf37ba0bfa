"""Tally, validate and analyse election data from nested vote documents with Apache Spark."""

__version__ = "0.1.0"
