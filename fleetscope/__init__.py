"""Spark jobs that monitor, audit and plan maintenance for a fleet of database servers."""

__version__ = "0.1.0"
