"""Business metrics and dashboard tables."""
