"""DataFrame operators: cleaning transforms, dense key assignment, skew-aware
joins and distributed ranking."""
