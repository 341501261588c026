"""End-to-end jobs.  Each public job takes a SparkSession and a folder of input
tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
