"""Filter, enrich, join and count keyed record logs on Spark, in batch or streaming mode."""

__version__ = "0.1.0"
