"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write outputs also take `output_dir`, the root of the target warehouse.
If it is omitted, outputs go to scratch space and last for the lifetime of the Spark application.
"""
