"""Registrum: load, validate and analyse a course provider's records with Spark."""

__version__ = "0.3.0"
