"""Home-sales analytics on Spark: ingest monthly extracts, clean and profile them, train models, predict prices."""

__version__ = "0.1.0"
