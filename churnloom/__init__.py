"""Subscription churn prediction on Spark, from raw profiles, payments and usage logs to subscriber scores."""

__version__ = "0.1.0"
