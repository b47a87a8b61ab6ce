"""Tillbook: retail order, revenue and catalog analytics on PySpark."""

__version__ = "0.2.0"
