"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output also
take `output_dir` and publish a new version there on every run, defaulting to the shared workspace directory.
Each module has a companion `<module>_sql` with DuckDB reference queries that the tests compare results against.
"""
