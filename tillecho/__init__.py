"""Load, enrich and compare sales and customer-support tweet feeds with Spark."""

__version__ = "0.1.0"
