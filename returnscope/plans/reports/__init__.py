"""Return-rate reports, customer lists and significance tests."""
