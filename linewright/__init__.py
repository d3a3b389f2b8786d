"""Data quality, cleaning and sales analytics for retail order lines, on Apache Spark."""

__version__ = "0.1.0"
