"""Train, serve and monitor tabular models on Apache Spark."""

__version__ = "0.1.0"
