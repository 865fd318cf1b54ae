"""Data sources: stored tables, CSV files and message topics."""
