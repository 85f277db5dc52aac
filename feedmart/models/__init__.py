"""Estimates and predictions from the transaction feed."""
