"""End-to-end jobs.  Each takes a SparkSession and the directory holding the
input tables (``<dir>/<table>.parquet``) plus keyword parameters, and
returns a DataFrame."""
