"""The named jobs. Each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns its result as a DataFrame."""
