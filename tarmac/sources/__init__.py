"""Readers and writers: source tables, CSV drops, drop records, JDBC."""
