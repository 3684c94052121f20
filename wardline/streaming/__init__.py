"""Incremental and streaming jobs: merges into current-state tables and Structured Streaming pipelines.

Streams read a landing folder in which each load of a table arrives as a
Parquet file whose name starts with the table name (``appointments*.parquet``),
one file per trigger, and keep their progress in a checkpoint folder so a
stopped job resumes without losing or repeating rows.
"""
