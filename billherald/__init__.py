"""Billing audiences and customer notifications on Apache Spark."""

__version__ = "0.1.0"
