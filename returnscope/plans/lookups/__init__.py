"""Batch point-in-time lookups of customer history."""
