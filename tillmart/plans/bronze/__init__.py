"""Bronze layer: CSV extracts and incremental deliveries, landed unmodified as strings."""
