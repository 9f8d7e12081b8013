"""Structured Streaming jobs over arriving export files.

Every stream reads Parquet files with a declared schema, keeps its progress
(and any aggregation state) in a checkpoint in the shared folder, and writes
through idempotent upserts or Spark's exactly-once file sink, so a restart
from the checkpoint neither loses nor repeats rows.  The (spark, source)
jobs drain all files present (``availableNow``) and return the result table.
"""
