"""Training-data operators: counting, filtering, deduplicating, packing and
storing text corpora as Spark jobs."""
