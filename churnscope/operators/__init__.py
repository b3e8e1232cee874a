"""DataFrame operators: cleaning, dense keys, skew-aware joins, measures, checks."""
