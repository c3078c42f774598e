"""Churn models and their evaluation."""
