"""Funnel, churn and retention analytics for subscription products, on Apache Spark."""

__version__ = "0.2.0"
