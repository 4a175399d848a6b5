"""Incremental payments analytics on PySpark, from feeds to bronze tables, facts and reports."""

__version__ = "0.1.0"
