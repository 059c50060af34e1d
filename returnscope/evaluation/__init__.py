"""Model evaluation. Inputs have a non-null ``score``, a ``returned`` label, and grouping keys."""
