"""Incremental jobs over files as they land, built on Structured Streaming.

Every job reads a landing folder as a file stream, checkpoints its progress
in a caller-given folder and writes exactly once: either through Spark's
file sink (whose log records committed files) or through ``foreachBatch``
writes that overwrite only the partitions of their own micro-batch, so a
replayed micro-batch replaces its earlier attempt instead of adding to it.
"""
