"""tavola: restaurant and pizza-delivery analytics on Spark DataFrames.

The package cleans raw order, courier, rating and loyalty tables into typed
tables and answers business questions over them (spend, loyalty points,
order volumes, courier performance, ingredient use, revenue and ratings).

Layout:
  sources/    declared raw schemas, table readers and writers
  functions/  column expressions shared by the operators (parsing, rounding)
  operators/  DataFrame -> DataFrame operators, one business question each
  plans/      jobs of (spark, data_dir) that read the raw tables and run operators
  streaming/  Structured Streaming ingestion and windowed counts
"""

__all__ = ["session"]
