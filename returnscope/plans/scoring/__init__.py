"""Validate, score and explain requests for new orders."""
