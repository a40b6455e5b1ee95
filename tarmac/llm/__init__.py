"""Operators for preparing large text corpora: extraction, duplicates, contamination, scoring, tokens."""
