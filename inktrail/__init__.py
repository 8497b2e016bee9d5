"""Wiki dump ingestion, topic expansion and contributor analytics on Spark."""

__version__ = "0.1.0"
