"""Reusable DataFrame operators: filters, windows, aggregations and grouped models."""
