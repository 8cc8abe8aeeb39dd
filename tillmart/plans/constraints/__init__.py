"""Constraint checks: find rows that violate a table definition and reject loads that contain any."""
