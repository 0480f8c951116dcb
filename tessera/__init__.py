"""tessera: batch and streaming data jobs on Spark DataFrames, SQL, Structured Streaming and MLlib."""

__version__ = "0.1.0"
