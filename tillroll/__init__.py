"""Sales analytics over raw invoice lines, on Apache Spark."""

__version__ = "0.1.0"
