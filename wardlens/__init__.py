"""Hospital operations analytics on Spark: cleaning, quality gate, star schema, reports and models."""

__version__ = "0.1.0"
