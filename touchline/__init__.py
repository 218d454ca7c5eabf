"""Football match analytics on Apache Spark: ingestion, league reports, audits, ratings and streaming."""

__version__ = "0.1.0"
