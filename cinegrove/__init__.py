"""Explain which movies are rated above average, using Spark on a catalog and its event logs."""

__version__ = "0.1.0"
