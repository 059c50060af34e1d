"""Return-risk models: feature encoding, training, selection, persistence and explainability."""
