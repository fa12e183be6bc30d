"""Constraint checks, profiling and reconciliation for the feed, bronze and the star schema."""
