"""Built-in lookup tables, used when the caller does not provide their own."""
