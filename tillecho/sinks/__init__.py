"""Sinks for Parquet tables in the data lake and tables in a relational warehouse."""
