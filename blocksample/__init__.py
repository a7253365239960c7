"""Random-sample block analytics on Spark.

A table is rewritten as K *blocks*, each a reproducible random sample of
the whole, so that one block (or a few) can stand in for all of the data.
Around that core the package loads delimited measurement files into
labelled tables, computes distributions and estimates per block and for
the whole, compares classifiers trained on one block with those trained on
everything, and counts itemset support - all as DataFrame, SQL, MLlib and
Structured Streaming jobs.

Sub-packages:

``functions``  column expressions: seeded hashing, line parsing, statistics
``sources``    file scans with line numbers, block-set storage
``operators``  block assignment, sampling, summaries, itemsets, models
``plans``      end-to-end jobs that read tables from a directory
``streaming``  incremental versions of the block and summary jobs
"""

__all__ = ["session"]
