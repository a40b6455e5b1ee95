"""Generic table operators: merges, surrogate keys, lookups and quality checks."""
