"""Structured Streaming jobs for incoming CSV files and the order line change feed."""
