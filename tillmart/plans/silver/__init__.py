"""The silver layer: typed, cleaned and deduplicated tables."""
