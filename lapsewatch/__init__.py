"""Subscription churn analytics on Spark: ingest, member features, models and monitoring."""

__version__ = "0.1.0"
