"""Sales analytics, bulk text enrichment, document retrieval and search on Apache Spark."""

__version__ = "0.1.0"
