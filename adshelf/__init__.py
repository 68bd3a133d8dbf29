"""Daily product recommendations for advertisers, and related analytics, on Apache Spark."""

__version__ = "0.1.0"
