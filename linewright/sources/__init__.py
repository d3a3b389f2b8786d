"""I/O for reading input tables and CSV files, and for writing and publishing results."""
