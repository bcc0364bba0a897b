"""Spark jobs that turn a marketplace's raw order feeds into a warehouse, a mart and reports."""

__version__ = "0.1.0"
