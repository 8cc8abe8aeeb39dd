"""Non-blocking data quality checks for the raw and silver tables."""
