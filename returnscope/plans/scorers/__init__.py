"""Evaluate external scorers from their logged scores."""
