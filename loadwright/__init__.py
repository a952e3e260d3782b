"""loadwright: batch warehouse loading on Spark.

Read delimited feeds, SQL results and time series as DataFrames, clean and
conform their columns, build roll-ups, and apply the result to a target by
append, full replacement, partition replacement, update or upsert with
created/updated audit stamps.  Calendar batches, run history and streaming
loads are expressed with the same DataFrame operations.
"""

__version__ = "0.1.0"
