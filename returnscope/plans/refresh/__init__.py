"""Resumable multi-stage pipelines."""
