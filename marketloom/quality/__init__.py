"""Data quality checks for the raw and clean tables."""
