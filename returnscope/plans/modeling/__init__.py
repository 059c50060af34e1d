"""Prepare, train and explain the return models."""
